-- Lines held more or less often by the November 2022 reconciliation than by its last published run.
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
), changes AS (
  SELECT order_id, requested_ts, item_name, sku, CAST(requested_ts AS DATE) AS requested_date,
         qty_refunded, 1 AS n
  FROM due JOIN cancelled USING (order_id, sku)
  WHERE requested_ts BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
  UNION ALL
  SELECT order_id, requested_ts, item_name, sku, requested_date, qty_refunded, -1
  FROM published_lines WHERE window_id = (
    SELECT window_id FROM run_windows WHERE start_date = '2022-11-01' AND end_date = '2022-11-30'
    ORDER BY requested_at DESC, window_id DESC LIMIT 1)
)
SELECT CASE WHEN sum(n) > 0 THEN 'new' ELSE 'gone' END AS change, abs(sum(n)) AS copies,
       order_id, requested_ts, item_name, sku, requested_date, qty_refunded
FROM changes GROUP BY ALL HAVING sum(n) <> 0
