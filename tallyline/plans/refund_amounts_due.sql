-- Amount to refund per cancelled order for items still held for delivery in November 2022.
WITH held AS (
  SELECT DISTINCT sales_order_no AS order_id, item_code AS sku FROM outstanding_lines
  WHERE regexp_full_match(requested_delivery_date, '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
    AND try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''')
        BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
), items AS (
  SELECT o.increment_id AS order_id, CAST(trunc(i.qty_ordered) AS BIGINT) AS units, p.unit_price
  FROM store_orders o JOIN store_order_items i ON i.order_id = o.entity_id
  JOIN held h ON h.order_id = o.increment_id AND h.sku = i.sku
  LEFT JOIN store_item_prices p USING (item_id)
  WHERE o.status IN ('canceled', 'closed')
    AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
)
SELECT order_id, count(*) AS items, coalesce(sum(units), 0) AS units,
       coalesce(sum(units * unit_price), 0) AS amount,
       count(*) FILTER (units IS NULL OR unit_price IS NULL) AS unpriced_items
FROM items GROUP BY order_id
