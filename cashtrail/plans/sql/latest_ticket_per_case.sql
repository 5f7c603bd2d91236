, tickets AS (
    SELECT u.update_id, c.detection_key, u.assigned_team, c.priority_band, u.updated_at AS created_at
    FROM case_updates u JOIN banded c ON c.exception_type = u.exception_type AND c.source_record_id = u.source_record_id
    WHERE u.assigned_team IS NOT NULL
)
SELECT detection_key, update_id, assigned_team, priority_band, created_at, tickets FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY detection_key ORDER BY created_at DESC, update_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY detection_key) AS tickets
    FROM tickets) WHERE rn = 1
