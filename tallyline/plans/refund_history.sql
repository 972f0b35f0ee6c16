-- Every published refund once, with its runs and the lines still held.
WITH runs AS (
  SELECT order_id, sku, window_id, sum(coalesce(qty_refunded, 0)) AS units
  FROM published_lines GROUP BY ALL
), held AS (
  SELECT sales_order_no AS order_id, item_code AS sku, count(*) AS n FROM outstanding_lines GROUP BY ALL
)
SELECT order_id, sku, count(DISTINCT r.window_id) AS runs, min(requested_at) AS first_run_at,
       max(requested_at) AS last_run_at, max(units) AS units, coalesce(any_value(n), 0) AS lines_held
FROM runs r LEFT JOIN run_windows w ON w.window_id = r.window_id LEFT JOIN held USING (order_id, sku)
GROUP BY order_id, sku
