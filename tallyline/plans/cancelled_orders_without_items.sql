-- Cancelled or closed orders of November 2022 without any order line.
SELECT o.entity_id, o.increment_id AS order_id, o.status, o.created_at
FROM store_orders o
WHERE o.status IN ('canceled', 'closed')
  AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
  AND NOT EXISTS (SELECT 1 FROM store_order_items i WHERE i.order_id = o.entity_id)
