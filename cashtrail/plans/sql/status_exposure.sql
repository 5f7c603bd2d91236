SELECT CASE status WHEN 'Open' THEN 1 WHEN 'Investigating' THEN 2 WHEN 'Resolved' THEN 3 WHEN 'Dismissed' THEN 4 END AS status_order,
       status, COUNT(*) AS cases, CAST(SUM(estimated_recoverable) AS DECIMAL(26,2)) AS exposure
FROM current_cases GROUP BY status ORDER BY 1
