WITH trading AS (
    SELECT day, count(*) AS system_rows, row_number() OVER (ORDER BY day) AS number
    FROM items WHERE side = 'system' AND day IS NOT NULL GROUP BY day
),
silent AS (
    SELECT bank, day, system_rows,
           number - row_number() OVER (PARTITION BY bank ORDER BY day) AS stretch
    FROM (SELECT *, unnest((SELECT list(DISTINCT bank) FROM bank_trx)) AS bank FROM trading)
    ANTI JOIN items USING (bank, day)
)
SELECT bank, min(day) AS first_day, max(day) AS last_day, count(*) AS silent_days,
       sum(system_rows)::BIGINT AS system_rows
FROM silent
GROUP BY bank, stretch
