WITH waiting AS (
    SELECT id AS trxid, day, type, amount,
           row_number() OVER (PARTITION BY day, type, amount ORDER BY id) AS place
    FROM leftovers WHERE side = 'system'
),
arrived AS (
    SELECT uniqueidentifier, date AS day, type, amount, reconcilefile,
           row_number() OVER (
               PARTITION BY date, type, amount ORDER BY reconcilefile, filename, line_no
           ) AS place
    FROM bank_firsts ANTI JOIN bank_trx USING (uniqueidentifier)
)
SELECT trxid, uniqueidentifier, day, amount, reconcilefile
FROM waiting JOIN arrived USING (day, type, amount, place)
