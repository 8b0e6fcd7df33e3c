SELECT side, file, count(*) AS row_count,
       count(*) FILTER (amount IS NULL) AS null_amount,
       count(*) FILTER (amount <= 0) AS nonpositive_amount,
       count(*) FILTER ((type IN ('DEBIT', 'CREDIT')) IS NOT TRUE) AS bad_type,
       count(*) FILTER (day IS NULL) AS null_day,
       count(*) FILTER (
           (amount > 0 AND type IN ('DEBIT', 'CREDIT') AND day IS NOT NULL) IS NOT TRUE
       ) AS faulty
FROM items
GROUP BY side, file
