SELECT bank, day AS date, count(*) AS bank_rows, count(partner_id) AS matched,
       count(partner_id) / count(*) AS match_rate,
       sum(count(partner_id)) OVER recent / sum(count(*)) OVER recent AS match_rate_7d
FROM status
WHERE side = 'bank' AND day IS NOT NULL
GROUP BY bank, day
WINDOW recent AS (PARTITION BY bank ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
