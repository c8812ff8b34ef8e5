SELECT customer_id, date_of_birth, gender, smoker_status, province,
       list_filter([CASE WHEN gender IS NULL THEN 'DQ02' END,
                    CASE WHEN date_of_birth IS NULL OR (2026 - year(date_of_birth)) NOT BETWEEN 18 AND 90 THEN 'DQ05' END,
                    CASE WHEN province IS NOT NULL AND province NOT IN ('Gauteng', 'Western Cape', 'KwaZulu-Natal', 'Eastern Cape', 'Free State', 'Limpopo', 'Mpumalanga', 'North West', 'Northern Cape') THEN 'DQ08' END],
                   lambda x: x IS NOT NULL) AS failed_rules,
       'accepted' AS outcome
FROM customers
