-- Alerts for every held warehouse line of a cancelled or closed order.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
)
SELECT o.increment_id AS order_id, i.sku, o.status,
       CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded, t.requested_ts, t.item_name
FROM store_orders o
JOIN store_order_items i ON i.order_id = o.entity_id
JOIN typed t ON t.sales_order_no = o.increment_id AND t.item_code = i.sku
WHERE o.status IN ('canceled', 'closed')
