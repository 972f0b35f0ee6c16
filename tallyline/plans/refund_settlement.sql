-- Refunds asked for by published reports against refunds paid by hand.
WITH items AS (
  SELECT o.increment_id, trim(o.increment_id) AS typed, ltrim(trim(o.increment_id), '0') AS order_id,
         upper(trim(i.sku)) AS sku, o.status, trunc(i.qty_ordered) AS units
  FROM store_orders o JOIN store_order_items i ON i.order_id = o.entity_id
), paid AS (
  SELECT *, trim(order_no) AS typed, ltrim(trim(order_no), '0') AS number, upper(trim(sku)) AS code FROM manual_refunds
), meant AS (
  SELECT p.refund_id, any_value(i.order_id) AS order_id
  FROM paid p JOIN items i ON i.sku = p.code AND i.status IN ('canceled', 'closed')
   AND (damerau_levenshtein(p.typed, i.typed) = 1 OR damerau_levenshtein(p.number, i.order_id) = 1)
  WHERE NOT EXISTS (FROM items k WHERE k.order_id = p.number AND k.sku = p.code)
  GROUP BY p.refund_id HAVING count(DISTINCT i.increment_id) = 1
), refunded AS (
  SELECT coalesce(m.order_id, p.number) AS order_id, p.code AS sku, count(*) AS refunds,
         sum(coalesce(units, 0)) AS units_paid, sum(coalesce(amount, 0)) AS amount_paid
  FROM paid p LEFT JOIN meant m USING (refund_id) GROUP BY ALL
), published AS (
  SELECT DISTINCT ltrim(trim(order_id), '0') AS order_id, upper(trim(sku)) AS sku FROM published_lines
), due AS (
  SELECT order_id, sku, coalesce(sum(i.units), 0) AS units_due
  FROM published LEFT JOIN items i USING (order_id, sku) GROUP BY ALL
), settled AS (
  SELECT coalesce(d.order_id, r.order_id) AS order_id, coalesce(d.sku, r.sku) AS sku, units_due,
         coalesce(refunds, 0) AS refunds, coalesce(units_paid, 0) AS units_paid, coalesce(amount_paid, 0) AS amount_paid
  FROM due d FULL JOIN refunded r ON d.order_id = r.order_id AND d.sku = r.sku
)
SELECT order_id, sku,
       CASE WHEN units_due IS NULL THEN 'unasked' WHEN refunds = 0 THEN 'unpaid' WHEN units_paid < units_due THEN 'short'
            WHEN units_paid > units_due THEN 'excess' ELSE 'settled' END AS state,
       CAST(coalesce(units_due, 0) AS BIGINT) AS units_due, refunds, CAST(units_paid AS BIGINT) AS units_paid,
       CAST(amount_paid AS DECIMAL(38, 4)) AS amount_paid
FROM settled
