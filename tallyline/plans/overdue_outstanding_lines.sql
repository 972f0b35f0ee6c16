-- Lines still outstanding whose requested day is before 30 November 2022.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
)
SELECT sales_order_no, requested_ts, item_name, item_code,
       CAST(DATE '2022-11-30' - CAST(requested_ts AS DATE) AS INTEGER) AS days_overdue
FROM typed
WHERE CAST(requested_ts AS DATE) < DATE '2022-11-30'
