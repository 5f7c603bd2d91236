, tickets AS (
    SELECT u.update_id, c.detection_key, u.assigned_team
    FROM case_updates u JOIN banded c ON c.exception_type = u.exception_type AND c.source_record_id = u.source_record_id
    WHERE u.assigned_team IS NOT NULL
), per_case AS (
    SELECT assigned_team, detection_key, COUNT(*) AS n FROM tickets GROUP BY 1, 2
)
SELECT p.assigned_team, CAST(SUM(p.n) AS BIGINT) AS tickets, COUNT(*) AS cases,
       COUNT(*) FILTER (WHERE c.status IN ('Open', 'Investigating')) AS active_cases,
       CAST(COALESCE(SUM(c.estimated_recoverable) FILTER (WHERE c.status IN ('Open', 'Investigating')), 0) AS DECIMAL(26,2)) AS active_exposure
FROM per_case p LEFT JOIN current_cases c ON c.detection_key = p.detection_key
GROUP BY 1 ORDER BY 1
