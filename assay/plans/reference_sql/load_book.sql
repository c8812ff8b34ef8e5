SELECT 'customers' AS table_name, count(*) AS rows, 5 AS columns FROM customers
UNION ALL SELECT 'policies', count(*), 9 FROM policies
UNION ALL SELECT 'premiums', count(*), 5 FROM premiums
UNION ALL SELECT 'claims', count(*), 6 FROM claims
