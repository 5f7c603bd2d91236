, v AS (
    SELECT 'segment' AS dimension, segment AS value FROM core_customers
    UNION ALL SELECT 'region', region FROM core_customers
    UNION ALL SELECT 'category', category FROM core_products
    UNION ALL SELECT 'fulfillment_center', fulfillment_center FROM core_shipments
    UNION ALL SELECT 'payment_terms_days', CAST(payment_terms_days AS VARCHAR) FROM core_contracts
)
SELECT dimension, value, COUNT(*) AS rows, ROUND(COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY dimension), 4) AS share
FROM v GROUP BY 1, 2
