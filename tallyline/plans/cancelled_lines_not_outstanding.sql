-- Cancelled lines of November 2022 the warehouse does not hold at any date.
SELECT item_id, order_id, sku, qty_refunded FROM (
  SELECT i.item_id, o.increment_id AS order_id, i.sku, i.qty_ordered,
         CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
  FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
    AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
) s
WHERE sku IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM outstanding_lines l
                  WHERE l.sales_order_no = s.order_id AND l.item_code = s.sku)
