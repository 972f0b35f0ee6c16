-- Refunds for goods that the warehouse still holds, at every level of store, week and product.
WITH held AS (
  SELECT sales_order_no, item_code, min(CASE
           WHEN regexp_full_match(requested_delivery_date, '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
           THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END) AS due
  FROM outstanding_lines GROUP BY ALL
), items AS (
  SELECT o.store_id, CAST(date_trunc('week', h.due) AS DATE) AS week, i.sku,
         coalesce(CAST(trunc(i.qty_ordered) AS BIGINT), 0) AS units, coalesce(p.unit_price, 0) AS unit_price
  FROM store_orders o JOIN store_order_items i ON i.order_id = o.entity_id
  JOIN held h ON h.sales_order_no = o.increment_id AND h.item_code = i.sku
  LEFT JOIN store_item_prices p USING (item_id)
  WHERE o.status IN ('canceled', 'closed')
)
SELECT CASE grouping(store_id, week, sku) WHEN 0 THEN 'store+week+sku' WHEN 1 THEN 'store+week' WHEN 2 THEN 'store+sku'
         WHEN 4 THEN 'week+sku' WHEN 3 THEN 'store' WHEN 5 THEN 'week' WHEN 6 THEN 'sku' ELSE 'all' END AS level,
       store_id, week, sku, count(*) AS items, sum(units) AS units, sum(units * unit_price) AS amount
FROM items GROUP BY CUBE (store_id, week, sku) HAVING count(*) > 0
