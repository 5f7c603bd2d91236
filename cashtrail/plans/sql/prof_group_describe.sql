, vals AS (
    SELECT 'list_price' AS measure, category AS group_value, CAST(list_price AS DOUBLE) AS v FROM core_products
    UNION ALL SELECT 'max_discount_pct', cu.segment, CAST(k.max_discount_pct AS DOUBLE) FROM core_contracts k JOIN core_customers cu USING (customer_id)
    UNION ALL SELECT 'sla_fulfillment_days', cu.segment, CAST(k.sla_fulfillment_days AS DOUBLE) FROM core_contracts k JOIN core_customers cu USING (customer_id)
    UNION ALL SELECT 'order_value', d.segment, CAST(ov.order_value AS DOUBLE) FROM ov JOIN order_dims d USING (order_id) WHERE d.segment IS NOT NULL
)
SELECT measure, group_value, COUNT(v) AS n, MIN(v) AS min, AVG(v) AS mean, MEDIAN(v) AS median, MAX(v) AS max
FROM vals GROUP BY 1, 2
