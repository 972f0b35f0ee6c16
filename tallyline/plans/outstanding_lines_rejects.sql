-- Export lines that cannot be reconciled, with the first failing check.
WITH typed AS (
  SELECT sales_order_no, requested_delivery_date, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
), checked AS (
  SELECT *, CASE WHEN requested_ts IS NULL THEN 'date'
                 WHEN sales_order_no IS NULL OR trim(sales_order_no) = '' THEN 'order'
                 WHEN item_code IS NULL OR trim(item_code) = '' THEN 'sku' END AS reason
  FROM typed
)
SELECT sales_order_no, requested_delivery_date, item_name, item_code, reason
FROM checked WHERE reason IS NOT NULL
