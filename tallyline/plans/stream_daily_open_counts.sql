-- Warehouse lines per due day once the whole export has streamed in.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
)
SELECT CAST(requested_ts AS DATE) AS requested_date, count(*) AS lines
FROM typed WHERE requested_ts IS NOT NULL
GROUP BY 1
