-- Open warehouse lines of cancelled or closed store orders, November 2022.
WITH due AS (
  SELECT sales_order_no AS order_id, item_name, item_code AS sku,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
), cancelled AS (
  SELECT o.increment_id AS order_id, i.sku, CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
  FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
    AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
)
SELECT row_number() OVER (ORDER BY requested_ts NULLS FIRST, order_id NULLS FIRST, sku NULLS FIRST,
                          qty_refunded NULLS FIRST, item_name NULLS FIRST) - 1 AS row_index,
       order_id, requested_ts, item_name, sku, CAST(requested_ts AS DATE) AS requested_date,
       qty_refunded
FROM due JOIN cancelled USING (order_id, sku)
WHERE requested_ts BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
