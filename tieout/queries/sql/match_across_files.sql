WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side, day, type, amount ORDER BY id) AS place
    FROM leftovers
)
SELECT s.id AS trxid, b.id AS uniqueidentifier, day, type, amount,
       s.file AS filename, b.file AS reconcilefile
FROM ranked s JOIN ranked b USING (day, type, amount, place)
WHERE s.side = 'system' AND b.side = 'bank'
