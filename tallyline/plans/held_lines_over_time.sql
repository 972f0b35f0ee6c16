-- Lines that the warehouse holds from every moment on, and those of cancelled orders.
WITH orders AS (
  SELECT increment_id, min(created_at) AS created_at,
         max(CASE WHEN status IN ('canceled', 'closed') THEN 1 ELSE 0 END) AS cancelled
  FROM store_orders GROUP BY increment_id
), held AS (
  SELECT o.created_at, o.cancelled, try_strptime(l.requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') AS due
  FROM outstanding_lines l JOIN orders o ON o.increment_id = l.sales_order_no
  WHERE regexp_full_match(l.requested_delivery_date, '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
), moments AS (
  SELECT "at", sum(n) AS n, sum(c) AS c FROM (
    SELECT created_at AS "at", 1 AS n, cancelled AS c FROM held WHERE due > created_at
    UNION ALL SELECT due, -1, -cancelled FROM held WHERE due > created_at
  ) GROUP BY "at" HAVING sum(n) <> 0 OR sum(c) <> 0
)
SELECT "at", sum(n) OVER (ORDER BY "at") AS lines, sum(c) OVER (ORDER BY "at") AS cancelled_lines FROM moments
