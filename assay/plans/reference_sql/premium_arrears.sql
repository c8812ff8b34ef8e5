SELECT policy_id, count(*) AS payments, count(*) FILTER (WHERE status = 'Missed') AS missed,
       CASE WHEN (count(*)) <> 0 THEN CAST(sign(count(*) FILTER (WHERE status = 'Missed')) * sign(count(*)) * ((20000 * abs(count(*) FILTER (WHERE status = 'Missed')) + abs(count(*))) // (2 * abs(count(*)))) / 100 AS DECIMAL(5,2)) END AS missed_pct,
       max(payment_date) AS last_payment_date
FROM premiums
WHERE policy_id IS NOT NULL
GROUP BY policy_id
