-- Cancelled lines of November 2022 whose fractional quantity is cut when made whole.
SELECT item_id, order_id, sku, qty_ordered, qty_refunded,
       CAST(qty_ordered - qty_refunded AS DECIMAL(12,4)) AS qty_lost
FROM (
  SELECT i.item_id, o.increment_id AS order_id, i.sku, i.qty_ordered,
         CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
  FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
    AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
) s
WHERE qty_ordered IS NOT NULL AND qty_ordered <> floor(qty_ordered)
