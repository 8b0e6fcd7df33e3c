SELECT side, bank,
       CASE WHEN day IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7'
            WHEN age <= 30 THEN '8-30' WHEN age <= 60 THEN '31-60' ELSE '61+' END AS band,
       count(*) AS open_rows, sum(amount)::DECIMAL(22, 2) AS open_amount, min(day) AS oldest_day
FROM (SELECT *, DATE '2025-03-31' - day AS age FROM open_items)
GROUP BY ALL
