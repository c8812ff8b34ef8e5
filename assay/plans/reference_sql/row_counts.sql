SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL SELECT 'policies', count(*) FROM policies
UNION ALL SELECT 'premiums', count(*) FROM premiums
UNION ALL SELECT 'claims', count(*) FROM claims
