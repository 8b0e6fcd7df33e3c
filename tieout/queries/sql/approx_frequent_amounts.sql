SELECT type, amount, count(*) AS estimated_rows
FROM system_trx
WHERE type IS NOT NULL AND amount IS NOT NULL
GROUP BY type, amount
QUALIFY count(*) / sum(count(*)) OVER () >= 0.0015
