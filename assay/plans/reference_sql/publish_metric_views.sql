-- Each view has a row per group that occurs in its tables.
SELECT 'vw_api' AS view_name, count(*) AS row_count
FROM (SELECT DISTINCT product, channel FROM policies WHERE status = 'In-Force' AND monthly_premium > 0)
UNION ALL
SELECT 'vw_loss_ratio', count(*)
FROM (SELECT DISTINCT product FROM policies WHERE policy_id IN (SELECT policy_id FROM premiums WHERE status = 'Paid'))
UNION ALL
SELECT 'vw_lapse_rate', count(*) FROM (SELECT DISTINCT product FROM policies)
UNION ALL
SELECT 'vw_persistency', count(DISTINCT year(start_date)) FROM policies
UNION ALL
SELECT 'vw_claims_summary', count(*) FROM (SELECT DISTINCT claim_type, decision FROM claims)
UNION ALL
SELECT 'vw_exec_summary', 1
