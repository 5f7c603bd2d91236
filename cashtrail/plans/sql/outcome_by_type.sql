SELECT exception_type, COUNT(*) AS cases, COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved_cases,
       COUNT(*) FILTER (WHERE status = 'Dismissed') AS dismissed_cases,
       CAST(SUM(estimated_recoverable) AS DECIMAL(26,2)) AS total_recoverable,
       CAST(SUM(actual_recovered) AS DECIMAL(26,2)) AS total_recovered,
       CASE WHEN SUM(estimated_recoverable) = 0 THEN NULL
            ELSE ROUND(CAST(100 * SUM(actual_recovered) AS DOUBLE) / CAST(SUM(estimated_recoverable) AS DOUBLE), 2) END AS recovery_rate_pct,
       ROUND(AVG(epoch(resolved_at - opened_at) / 86400.0) FILTER (WHERE status IN ('Resolved', 'Dismissed')), 2) AS avg_resolution_days
FROM sim_cases GROUP BY 1 ORDER BY total_recovered DESC, exception_type
