SELECT c.type_order, d.exception_type, COUNT(*) AS detections, CAST(SUM(d.gross_exposure) AS DECIMAL(26,2)) AS gross_exposure,
       CAST(SUM(d.estimated_recoverable) AS DECIMAL(26,2)) AS estimated_recoverable
FROM dets d JOIN catalogue c ON c.exception_type = d.exception_type GROUP BY 1, 2 ORDER BY 1
