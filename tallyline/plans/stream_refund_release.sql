-- Lines held for each cancelled order, or one row for an order without any.
SELECT o.entity_id, o.increment_id AS order_id, o.status, l.held IS NOT NULL AS held,
       CASE WHEN regexp_full_match(l.requested_delivery_date, '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
            THEN try_strptime(l.requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts,
       l.item_name, l.item_code AS sku
FROM store_orders o LEFT JOIN (SELECT *, true AS held FROM outstanding_lines) l ON l.sales_order_no = o.increment_id
WHERE o.status IN ('canceled', 'closed')
