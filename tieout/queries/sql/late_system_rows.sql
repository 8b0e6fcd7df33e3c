WITH covered AS (
    SELECT filename,
           (SELECT max(transactiontime)::DATE FROM system_trx earlier
            WHERE earlier.filename < files.filename) AS covered_through
    FROM (SELECT DISTINCT filename FROM system_trx) files
)
SELECT filename, transactiontime::DATE AS day, covered_through,
       (covered_through - transactiontime::DATE)::INT AS days_behind,
       count(*) AS late_rows, sum(amount)::DECIMAL(22, 2) AS late_amount
FROM system_trx JOIN covered USING (filename)
WHERE day <= covered_through
GROUP BY ALL
