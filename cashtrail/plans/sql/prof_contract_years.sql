SELECT status, COUNT(*) AS contracts, MIN((contract_end_date - contract_start_date) / 365.25) AS min_years,
       AVG((contract_end_date - contract_start_date) / 365.25) AS mean_years,
       MAX((contract_end_date - contract_start_date) / 365.25) AS max_years
FROM core_contracts WHERE contract_start_date IS NOT NULL AND contract_end_date IS NOT NULL GROUP BY 1 ORDER BY 1
