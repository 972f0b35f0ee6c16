-- The 20 products with most units due on cancelled orders, November 2022.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
), due AS (
  SELECT sales_order_no AS order_id, requested_ts, item_name, item_code AS sku,
         CAST(requested_ts AS DATE) AS requested_date
  FROM typed WHERE requested_ts BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
), store AS (
  SELECT i.item_id, o.increment_id AS order_id, i.sku, i.qty_ordered,
         CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
  FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
    AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
), paired AS (
  SELECT order_id, requested_ts, item_name, sku, requested_date, qty_refunded
  FROM due JOIN store USING (order_id, sku)
), per_sku AS (
  SELECT sku, CAST(coalesce(sum(qty_refunded), 0) AS BIGINT) AS qty, count(*) AS lines
  FROM paired GROUP BY sku
)
SELECT CAST(row_number() OVER (ORDER BY qty DESC, lines DESC, sku NULLS FIRST) AS INTEGER) AS rank,
       sku, qty, lines
FROM per_sku
ORDER BY rank
LIMIT 20
