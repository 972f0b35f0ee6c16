-- Lines due in November 2022 whose order number the store does not know.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
)
SELECT sales_order_no, requested_ts, item_name, item_code
FROM typed
WHERE requested_ts BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
  AND (sales_order_no IS NULL
       OR NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.increment_id = typed.sales_order_no))
