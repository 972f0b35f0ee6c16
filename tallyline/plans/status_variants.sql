-- Status values that only differ from a known status in case or surrounding spaces.
SELECT status, lower(trim(status)) AS canonical, count(*) AS orders
FROM store_orders
WHERE status IS NOT NULL
  AND status NOT IN ('complete', 'processing', 'pending', 'holded', 'payment_review', 'fraud',
                     'canceled', 'closed')
  AND lower(trim(status)) IN ('complete', 'processing', 'pending', 'holded', 'payment_review',
                              'fraud', 'canceled', 'closed')
GROUP BY status
