SELECT file, day, type, amount,
       count(*) FILTER (side = 'system') AS system_rows,
       count(*) FILTER (side = 'bank') AS bank_rows,
       count(DISTINCT bank) AS banks,
       system_rows * bank_rows AS candidates,
       least(system_rows, bank_rows) AS pairs,
       system_rows - bank_rows AS surplus
FROM items
WHERE day IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
GROUP BY file, day, type, amount
HAVING candidates >= 2
