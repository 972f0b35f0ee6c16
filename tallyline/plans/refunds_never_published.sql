-- Goods held for cancelled or closed orders that no published report listed, and why.
WITH lines AS (
  SELECT sales_order_no AS order_id, item_code AS sku,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
), store AS (
  SELECT o.increment_id AS order_id, i.sku, i.item_id, i.qty_ordered, o.created_at, o.updated_at
  FROM store_orders o JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
), held AS (
  SELECT * FROM lines JOIN store USING (order_id, sku)
  WHERE NOT EXISTS (FROM published_lines p WHERE p.order_id = lines.order_id AND p.sku = lines.sku)
), runs AS (
  SELECT requested_at, CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS first_day,
         CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS last_day
  FROM run_windows
  WHERE regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}')
), units AS (
  SELECT order_id, sku, sum(coalesce(trunc(qty_ordered), 0)) AS units FROM store GROUP BY ALL
), judged AS (
  SELECT order_id, sku, min(h.requested_ts) AS first_requested_ts, count(r.requested_at) AS runs,
         count(*) FILTER (r.requested_at > h.updated_at) AS later_runs
  FROM held h LEFT JOIN runs r ON h.requested_ts BETWEEN r.first_day AND r.last_day
                              AND CAST(h.created_at AS DATE) BETWEEN r.first_day AND r.last_day
  GROUP BY order_id, sku
)
SELECT order_id, sku,
       CASE WHEN later_runs > 0 THEN 'missed' WHEN runs > 0 THEN 'changed_later' ELSE 'no_run' END AS reason,
       CAST(units AS BIGINT) AS units, first_requested_ts
FROM judged JOIN units USING (order_id, sku)
