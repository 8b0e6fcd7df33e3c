SELECT side, file, day, count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS amount,
       min(id) AS first_id, max(id) AS last_id
FROM items GROUP BY side, file, day
