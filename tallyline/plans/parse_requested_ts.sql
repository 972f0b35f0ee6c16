-- Every warehouse export line with its delivery text parsed; NULL when invalid.
SELECT sales_order_no, requested_delivery_date, item_name, item_code,
       CASE WHEN regexp_full_match(requested_delivery_date,
                 '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
            THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
FROM outstanding_lines
