WITH cap AS (
  SELECT * FROM policy_capture QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY captured_at) = 1
), known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
base AS (
  SELECT c.*,
         c.sum_assured IS NULL AS f01,
         c.insured IS NOT NULL AND c.insured.gender IS NULL AS f02,
         (c.monthly_premium IS NULL OR c.monthly_premium <= 0) AS f03,
         coalesce(c.start_date > DATE '2026-07-01', false) AS f04,
         c.insured IS NOT NULL AND (c.insured.date_of_birth IS NULL
             OR (2026 - year(c.insured.date_of_birth)) NOT BETWEEN 18 AND 90) AS f05,
         k.customer_id IS NULL AS f07,
         c.insured IS NOT NULL AND coalesce(c.insured.province IS NOT NULL
             AND c.insured.province NOT IN ('Gauteng', 'Western Cape', 'KwaZulu-Natal', 'Eastern Cape', 'Free State', 'Limpopo', 'Mpumalanga', 'North West', 'Northern Cape'), false) AS f08,
         row_number() OVER (ORDER BY c.captured_at, c.capture_id) AS seq
  FROM cap c LEFT JOIN known k ON k.customer_id = c.customer_id
), firsts AS (
  SELECT policy_id, min(seq) AS first_ok FROM base
  WHERE NOT f03 AND NOT f07 AND policy_id IS NOT NULL GROUP BY policy_id
), judged AS (
  SELECT b.*, (b.policy_id IS NOT NULL AND f.first_ok IS NOT NULL AND b.seq > f.first_ok) AS f06
  FROM base b LEFT JOIN firsts f ON f.policy_id = b.policy_id
), tagged AS (
  SELECT *,
         list_filter([CASE WHEN f01 THEN 'DQ01' END, CASE WHEN f02 THEN 'DQ02' END, CASE WHEN f03 THEN 'DQ03' END,
                      CASE WHEN f04 THEN 'DQ04' END, CASE WHEN f05 THEN 'DQ05' END, CASE WHEN f06 THEN 'DQ06' END,
                      CASE WHEN f07 THEN 'DQ07' END, CASE WHEN f08 THEN 'DQ08' END],
                     lambda x: x IS NOT NULL) AS failed_rules,
         CASE WHEN f03 OR f06 OR f07 THEN 'returned' ELSE 'accepted' END AS outcome
  FROM judged
)
SELECT capture_id, policy_id, failed_rules, outcome FROM tagged
