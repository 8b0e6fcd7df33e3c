SELECT file AS filename, count(*) AS processed, count(partner_id) / count(*) AS match_rate
FROM status
WHERE side = 'system'
GROUP BY file
