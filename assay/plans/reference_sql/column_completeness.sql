SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE customer_id IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'date_of_birth' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date_of_birth IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE date_of_birth IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gender IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE gender IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'smoker_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE smoker_status IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE smoker_status IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'province' AS column_name, count(*) AS rows, count(*) FILTER (WHERE province IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE province IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM customers
UNION ALL
SELECT 'policies' AS table_name, 'policy_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE policy_id IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE policy_id IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE customer_id IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'product' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE product IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'channel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE channel IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE channel IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE status IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'start_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_date IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE start_date IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'sum_assured' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sum_assured IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE sum_assured IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'monthly_premium' AS column_name, count(*) AS rows, count(*) FILTER (WHERE monthly_premium IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE monthly_premium IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'payment_frequency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_frequency IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE payment_frequency IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM policies
UNION ALL
SELECT 'premiums' AS table_name, 'payment_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_id IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE payment_id IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM premiums
UNION ALL
SELECT 'premiums' AS table_name, 'policy_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE policy_id IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE policy_id IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM premiums
UNION ALL
SELECT 'premiums' AS table_name, 'payment_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_date IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE payment_date IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM premiums
UNION ALL
SELECT 'premiums' AS table_name, 'amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE amount IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM premiums
UNION ALL
SELECT 'premiums' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE status IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM premiums
UNION ALL
SELECT 'claims' AS table_name, 'claim_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE claim_id IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE claim_id IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'policy_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE policy_id IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE policy_id IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'claim_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE claim_date IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE claim_date IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'claim_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE claim_type IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE claim_type IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'claim_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE claim_amount IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE claim_amount IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'decision' AS column_name, count(*) AS rows, count(*) FILTER (WHERE decision IS NULL) AS null_values, CASE WHEN count(*) <> 0 THEN CAST((20000 * count(*) FILTER (WHERE decision IS NULL) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5,2)) END AS null_pct FROM claims
