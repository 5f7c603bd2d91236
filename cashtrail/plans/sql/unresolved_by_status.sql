SELECT status, COUNT(*) AS cases, CAST(SUM(estimated_recoverable) AS DECIMAL(26,2)) AS estimated_recoverable
FROM sim_cases WHERE status IN ('Open', 'Investigating') GROUP BY 1 ORDER BY 1
