SELECT 'customers' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT customer_name) AS distinct_names,
       MIN(created_at) AS first_created, MAX(created_at) AS last_created FROM core_customers
UNION ALL
SELECT 'products', COUNT(*), COUNT(DISTINCT product_name), MIN(created_at), MAX(created_at) FROM core_products
