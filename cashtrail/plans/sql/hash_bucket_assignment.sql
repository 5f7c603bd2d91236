, k AS (SELECT DISTINCT order_id FROM raw_orders),
h AS (SELECT order_id, ('0x' || substr(md5(order_id), 1, 8))::BIGINT / 4294967296.0 AS u,
             ('0x' || substr(md5(order_id || '-time'), 1, 8))::BIGINT / 4294967296.0 AS u2 FROM k)
SELECT order_id, u, CASE WHEN u < 0.68 THEN 'A' WHEN u < 0.78 THEN 'B' WHEN u < 0.90 THEN 'C' ELSE 'D' END AS bucket,
       CAST(GREATEST(1, ROUND(2 + u2 * 28)) AS INTEGER) AS resolution_days
FROM h
