SELECT CASE grouping(file, day, type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'day' WHEN 3 THEN 'file' ELSE 'total' END AS level,
       file AS filename, day, type,
       count(id) AS processed,
       count(partner_id) AS matched,
       count(id) - count(partner_id) AS unmatched,
       sum(amount)::DECIMAL(22, 2) AS sum_all,
       (sum(amount) FILTER (partner_id IS NOT NULL))::DECIMAL(22, 2) AS sum_matched,
       (sum_all - sum_matched)::DECIMAL(22, 2) AS total_discrepancies
FROM status
WHERE side = 'system'
GROUP BY ROLLUP (file, day, type)
