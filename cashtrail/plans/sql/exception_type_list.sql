SELECT CAST(ROW_NUMBER() OVER (ORDER BY exception_type) AS INTEGER) AS sort_order, exception_type
FROM (SELECT DISTINCT exception_type FROM current_cases) ORDER BY 1
