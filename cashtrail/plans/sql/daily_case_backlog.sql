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
, ends AS (
    SELECT detection_key, CAST(since AS DATE) AS day, arg_max(status, since) AS status FROM turns GROUP BY 1, 2
),
spans AS (
    SELECT e.*, LEAD(day) OVER (PARTITION BY detection_key ORDER BY day) AS until, b.estimated_recoverable
    FROM ends e JOIN banded b USING (detection_key)
),
days AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2026-09-01', (SELECT MAX(since) FROM turns), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT d.day, s.status, COUNT(x.detection_key) AS cases, COALESCE(SUM(x.estimated_recoverable), 0) AS estimated_recoverable
FROM days d CROSS JOIN (VALUES ('Open'), ('Investigating'), ('Resolved'), ('Dismissed')) s(status)
LEFT JOIN spans x ON x.status = s.status AND x.day <= d.day AND (x.until IS NULL OR x.until > d.day)
GROUP BY 1, 2
