-- Due lines of November 2022 missing a cancelled store line only by spacing, case or zeros.
WITH typed AS (
  SELECT sales_order_no, item_name, item_code,
         CASE WHEN regexp_full_match(requested_delivery_date,
                   '''\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}''')
              THEN try_strptime(requested_delivery_date, '''%d/%m/%Y %H:%M:%S''') END AS requested_ts
  FROM outstanding_lines
), due AS (
  SELECT * FROM typed WHERE requested_ts BETWEEN TIMESTAMP '2022-11-01 00:00:00' AND TIMESTAMP '2022-11-30 00:00:00'
), store AS (
  SELECT DISTINCT order_id AS store_order_id, sku AS store_sku FROM (
    SELECT i.item_id, o.increment_id AS order_id, i.sku, i.qty_ordered,
         CAST(trunc(i.qty_ordered) AS BIGINT) AS qty_refunded
  FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.entity_id
  WHERE o.status IN ('canceled', 'closed')
    AND CAST(o.created_at AS DATE) BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
  ) s WHERE sku IS NOT NULL AND order_id IS NOT NULL
), unmatched AS (
  SELECT * FROM due d
  WHERE NOT EXISTS (SELECT 1 FROM store s
                    WHERE s.store_order_id = d.sales_order_no AND s.store_sku = d.item_code)
)
SELECT u.sales_order_no, u.requested_ts, u.item_name, u.item_code, s.store_order_id, s.store_sku
FROM unmatched u JOIN store s
  ON regexp_replace(trim(u.sales_order_no), '^0+', '') = regexp_replace(trim(s.store_order_id), '^0+', '')
 AND upper(trim(u.item_code)) = upper(trim(s.store_sku))
