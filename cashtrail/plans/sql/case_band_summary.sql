SELECT CASE priority_band WHEN 'P1 - Immediate' THEN 1 WHEN 'P2 - High' THEN 2 ELSE 3 END AS band_order, priority_band,
       COUNT(*) AS cases, CAST(SUM(gross_exposure) AS DECIMAL(26,2)) AS gross_exposure,
       CAST(SUM(estimated_recoverable) AS DECIMAL(26,2)) AS estimated_recoverable
FROM banded GROUP BY 2 ORDER BY 1
