SELECT c.detection_key,
       CASE WHEN w.detection_key IS NULL THEN c.status ELSE w.status END AS status,
       CASE WHEN w.detection_key IS NULL THEN NULL ELSE w.action_taken END AS action_taken,
       CASE WHEN w.detection_key IS NULL THEN NULL ELSE w.resolution_reason END AS resolution_reason,
       CASE WHEN w.detection_key IS NULL THEN c.actual_recovered
            ELSE CAST(LEAST(GREATEST(COALESCE(w.actual_recovered, 0), 0), c.estimated_recoverable) AS DECIMAL(16,2)) END AS actual_recovered,
       CASE WHEN w.status IN ('Resolved', 'Dismissed') THEN w.updated_at END AS resolved_at
FROM banded c LEFT JOIN winners w ON w.detection_key = c.detection_key
