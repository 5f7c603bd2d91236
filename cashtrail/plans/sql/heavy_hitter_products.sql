SELECT product_id, COUNT(*) AS approx_lines, CAST(SUM(line_total) AS DECIMAL(26,2)) AS line_value
FROM core_order_items GROUP BY 1 ORDER BY approx_lines DESC, product_id LIMIT 20
