-- Cancelled orders one typing slip away from a refund whose order number is not known.
WITH typed AS (
  SELECT refund_id, order_no, trim(order_no) AS number, upper(trim(sku)) AS code
  FROM manual_refunds WHERE order_no IS NOT NULL AND sku IS NOT NULL
), pairs AS (
  SELECT DISTINCT o.increment_id, trim(o.increment_id) AS number, upper(trim(i.sku)) AS code,
         o.status IN ('canceled', 'closed') AS refund
  FROM store_orders o JOIN store_order_items i ON i.order_id = o.entity_id
), near AS (
  SELECT DISTINCT t.refund_id, t.order_no, p.increment_id AS store_order_id
  FROM (SELECT * FROM typed WHERE (ltrim(number, '0'), code) NOT IN (
          SELECT (ltrim(number, '0'), code) FROM pairs WHERE number IS NOT NULL AND code IS NOT NULL)) t
  JOIN pairs p ON p.code = t.code AND p.refund
  WHERE damerau_levenshtein(t.number, p.number) = 1
     OR damerau_levenshtein(ltrim(t.number, '0'), ltrim(p.number, '0')) = 1
)
SELECT *, count(*) OVER (PARTITION BY refund_id) AS candidates FROM near
