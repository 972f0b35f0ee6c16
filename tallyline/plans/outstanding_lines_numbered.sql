-- Every dated export line, numbered 0..n-1 in due order.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
)
SELECT row_number() OVER (ORDER BY requested_ts NULLS FIRST, sales_order_no NULLS FIRST,
                          item_code NULLS FIRST, item_name NULLS FIRST) - 1 AS row_index,
       sales_order_no, requested_ts, item_name, item_code
FROM typed WHERE requested_ts IS NOT NULL
