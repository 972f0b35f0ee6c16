-- Export lines present more than once, with their number of copies.
SELECT sales_order_no, requested_delivery_date, item_name, item_code, count(*) AS copies
FROM outstanding_lines
GROUP BY ALL
HAVING count(*) >= 2
