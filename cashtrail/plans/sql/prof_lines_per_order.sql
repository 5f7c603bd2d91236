SELECT d.segment, ov.line_count AS lines, COUNT(*) AS orders
FROM ov JOIN order_dims d USING (order_id) GROUP BY 1, 2 ORDER BY 1, 2
