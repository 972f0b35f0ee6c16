-- The hand-off record of every run request of a backfill.
WITH checked AS (
  SELECT window_id,
         CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date
  FROM run_windows
), windows AS (
  SELECT * FROM checked WHERE start_date <= end_date
), typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
), lines AS (
  SELECT w.window_id, t.sales_order_no AS order_id, t.requested_ts, t.item_name,
         t.item_code AS sku, CAST(t.requested_ts AS DATE) AS requested_date
  FROM typed t JOIN windows w
    ON t.requested_ts BETWEEN CAST(w.start_date AS TIMESTAMP) AND CAST(w.end_date AS TIMESTAMP)
), store AS (
  SELECT w.window_id, o.increment_id AS order_id, i.sku,
         CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
  FROM store_orders o
  JOIN windows w ON CAST(o.created_at AS DATE) BETWEEN w.start_date AND w.end_date
  LEFT JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
), paired AS (
  SELECT window_id, order_id, requested_ts, item_name, sku, requested_date, qty_refunded
  FROM lines JOIN store USING (window_id, order_id, sku)
), counts AS (
  SELECT window_id, count(*) AS n FROM paired GROUP BY window_id
)
SELECT c.window_id, c.start_date, c.end_date,
       (c.start_date IS NOT NULL AND c.end_date IS NOT NULL) AS ran,
       CASE WHEN c.start_date IS NOT NULL AND c.end_date IS NOT NULL
            THEN 'Open lines of cancelled orders ' || strftime(c.start_date, '%Y-%m-%d') || ' - '
                 || strftime(c.end_date, '%Y-%m-%d') || '.csv' END AS csv_name,
       CASE WHEN c.start_date IS NOT NULL AND c.end_date IS NOT NULL
            THEN coalesce(n.n, 0) END AS output_length
FROM checked c LEFT JOIN counts n USING (window_id)
