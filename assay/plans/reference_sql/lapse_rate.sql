SELECT product, count(*) AS total_policies, count(*) FILTER (WHERE status = 'Lapsed') AS lapsed_policies,
       CAST(((20000 * count(*) FILTER (WHERE status = 'Lapsed') + count(*)) // (2 * count(*))) / 100 AS DECIMAL(5,2)) AS lapse_rate_pct
FROM policies
GROUP BY product
