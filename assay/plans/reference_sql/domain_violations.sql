WITH allowed(table_name, column_name, options) AS (VALUES
  ('customers', 'gender', ['M', 'F']), ('customers', 'smoker_status', ['Non-Smoker', 'Smoker']),
  ('customers', 'province', ['Eastern Cape', 'Free State', 'Gauteng', 'KwaZulu-Natal', 'Limpopo', 'Mpumalanga',
                             'Northern Cape', 'North West', 'Western Cape']),
  ('policies', 'product', ['Life Cover', 'Funeral Cover', 'Disability Cover', 'Critical Illness', 'Credit Life']),
  ('policies', 'channel', ['Broker', 'Direct', 'Bancassurance', 'Tied Agent', 'Online']),
  ('policies', 'status', ['In-Force', 'Lapsed', 'Cancelled', 'Claimed']), ('policies', 'payment_frequency', ['Monthly', 'Annual']),
  ('premiums', 'status', ['Paid', 'Missed']), ('claims', 'claim_type', ['Death', 'Disability', 'Critical Illness', 'Retrenchment']),
  ('claims', 'decision', ['Approved', 'Repudiated', 'Pending'])
), stored AS (
  SELECT 'customers' AS table_name, column_name, value FROM (UNPIVOT (SELECT gender, smoker_status, province FROM customers)
    ON gender, smoker_status, province INTO NAME column_name VALUE value)
  UNION ALL SELECT 'policies', column_name, value FROM (UNPIVOT (SELECT product, channel, status, payment_frequency FROM policies)
    ON product, channel, status, payment_frequency INTO NAME column_name VALUE value)
  UNION ALL SELECT 'premiums', 'status', status FROM premiums WHERE status IS NOT NULL
  UNION ALL SELECT 'claims', column_name, value FROM (UNPIVOT (SELECT claim_type, decision FROM claims)
    ON claim_type, decision INTO NAME column_name VALUE value)
)
SELECT table_name, column_name, value, count(*) AS rows,
       any_value(list_filter(options, lambda o: lower(o) = lower(trim(value, ' ')))[1]) AS intended_value
FROM stored JOIN allowed USING (table_name, column_name)
WHERE NOT list_contains(options, value)
GROUP BY table_name, column_name, value
