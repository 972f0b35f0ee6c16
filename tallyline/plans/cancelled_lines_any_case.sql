-- Cancelled or closed lines of November 2022, status ignoring case and trailing spaces.
SELECT o.increment_id AS order_id, i.sku, CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.entity_id
WHERE lower(rtrim(o.status)) IN ('canceled', 'closed')
  AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
