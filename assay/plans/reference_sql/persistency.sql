SELECT CAST(year(start_date) AS INTEGER) AS cohort_year, count(*) AS policies_written,
       count(*) FILTER (WHERE status = 'In-Force') AS still_in_force,
       CAST(((20000 * count(*) FILTER (WHERE status = 'In-Force') + count(*)) // (2 * count(*))) / 100 AS DECIMAL(5,2))
         AS persistency_pct
FROM policies
WHERE start_date IS NOT NULL
GROUP BY year(start_date)
