WITH queued AS (
    SELECT *,
           row_number() OVER (PARTITION BY day, amount, type ORDER BY transactiontime, id) AS place
    FROM leftovers WHERE side = 'system'
)
SELECT d.id AS debit_trxid, c.id AS credit_trxid, day, amount,
       epoch_us(c.transactiontime) - epoch_us(d.transactiontime) AS gap_microseconds
FROM queued d JOIN queued c USING (day, amount, place)
WHERE d.type = 'DEBIT' AND c.type = 'CREDIT'
