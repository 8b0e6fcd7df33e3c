WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side, day, type ORDER BY amount, id) AS place
    FROM leftovers SEMI JOIN run USING (side, id)
)
SELECT s.id AS trxid, b.id AS uniqueidentifier, b.bank, day, type,
       s.amount AS system_amount, b.amount AS bank_amount,
       abs(s.amount - b.amount)::DECIMAL(13, 2) AS difference
FROM ranked s JOIN ranked b USING (day, type, place)
WHERE s.side = 'system' AND b.side = 'bank'
