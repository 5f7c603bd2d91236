SELECT CAST(COALESCE(SUM(estimated_recoverable) FILTER (WHERE status IN ('Open', 'Investigating')), 0) AS DECIMAL(26,2)) AS unresolved_exposure,
       COUNT(*) FILTER (WHERE status IN ('Open', 'Investigating') AND priority_band = 'P1 - Immediate') AS active_p1_cases,
       COUNT(*) FILTER (WHERE status IN ('Open', 'Investigating')) AS active_cases
FROM current_cases
