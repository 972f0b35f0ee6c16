-- The warehouse export as written to CSV and read back: unchanged.
SELECT sales_order_no, requested_delivery_date, item_name, item_code FROM outstanding_lines
