-- The whole refund backlog per store and due week (Monday), any due date.
WITH typed AS (
  SELECT sales_order_no AS order_id, item_code AS sku,
         CAST(CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS DATE) AS requested_date
  FROM outstanding_lines
), store AS (
  SELECT o.increment_id AS order_id, i.sku, o.store_id,
         CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
  FROM store_orders o JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
)
SELECT CAST(s.store_id AS INTEGER) AS store_id,
       CAST(date_trunc('week', t.requested_date) AS DATE) AS due_week,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(s.qty_refunded), 0) AS BIGINT) AS qty
FROM typed t JOIN store s USING (order_id, sku)
GROUP BY 1, 2
