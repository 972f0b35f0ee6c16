-- Furniture due in November 2022, newest first per product.
WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(requested_delivery_date,
                      '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
                 THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS ts
  FROM outstanding_lines
)
SELECT row_number() OVER (ORDER BY item_code NULLS FIRST, ts DESC NULLS LAST, sales_order_no NULLS FIRST,
         requested_delivery_date NULLS FIRST, item_name NULLS FIRST) - 1 AS position,
       sales_order_no, requested_delivery_date, item_name, item_code
FROM typed WHERE starts_with(item_code, 'FA-')
  AND ts BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
