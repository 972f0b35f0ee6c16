-- The November 2022 outstanding report as pages of 5000 lines.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
), due AS (
  SELECT * FROM typed WHERE requested_ts BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
), numbered AS (
  SELECT row_number() OVER (ORDER BY requested_ts NULLS FIRST, sales_order_no NULLS FIRST,
                            item_code NULLS FIRST, item_name NULLS FIRST) - 1 AS position,
         sales_order_no, requested_ts, item_name, item_code
  FROM due
)
SELECT CAST(position // 5000 + 1 AS INTEGER) AS page_num, position, sales_order_no, requested_ts,
       item_name, item_code
FROM numbered
