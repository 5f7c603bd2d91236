, counted AS (
    SELECT c.detection_key, u.updated_at AS since, arg_max(u.status, u.update_id) AS status
    FROM upd u JOIN banded c ON c.exception_type = u.exception_type AND c.source_record_id = u.source_record_id
    WHERE u.updated_at IS NOT NULL GROUP BY 1, 2
),
events AS (
    SELECT * FROM counted
    UNION ALL
    SELECT detection_key, opened_at, 'Open' FROM banded b
    WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.detection_key = b.detection_key AND c.since <= b.opened_at)
),
turns AS (
    SELECT detection_key, since, status FROM (SELECT *, LAG(status) OVER (PARTITION BY detection_key ORDER BY since) AS before FROM events)
    WHERE status IS DISTINCT FROM before
)
SELECT detection_key, status, since AS valid_from, LEAD(since) OVER (PARTITION BY detection_key ORDER BY since) AS valid_to FROM turns
