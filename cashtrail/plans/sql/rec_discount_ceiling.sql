SELECT seg.segment, COUNT(d.order_id) AS orders,
       COUNT(*) FILTER (WHERE d.discount_pct_applied > d.max_discount_pct) AS over_ceiling
FROM (VALUES ('Standard'), ('Strategic')) seg(segment)
LEFT JOIN (SELECT ov.*, cu.segment FROM ov JOIN core_customers cu USING (customer_id)) d ON d.segment = seg.segment
GROUP BY 1 ORDER BY 1
