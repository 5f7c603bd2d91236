SELECT COUNT(*) AS total_cases, COUNT(*) FILTER (WHERE status = 'Open') AS open_cases,
       COUNT(*) FILTER (WHERE status = 'Investigating') AS investigating_cases,
       COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved_cases,
       COUNT(*) FILTER (WHERE status = 'Dismissed') AS dismissed_cases,
       CAST(SUM(estimated_recoverable) AS DECIMAL(26,2)) AS estimated_recoverable,
       CAST(SUM(actual_recovered) AS DECIMAL(26,2)) AS actual_recovered,
       CASE WHEN SUM(estimated_recoverable) = 0 THEN NULL
            ELSE ROUND(CAST(100 * SUM(actual_recovered) AS DOUBLE) / CAST(SUM(estimated_recoverable) AS DOUBLE), 2) END AS recovery_rate,
       ROUND(AVG(epoch(resolved_at - opened_at) / 86400.0) FILTER (WHERE resolved_at IS NOT NULL), 2) AS avg_resolution_days
FROM current_cases
