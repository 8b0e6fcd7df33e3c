WITH kept AS (
    FROM system_trx UNION ALL BY NAME FROM system_firsts ANTI JOIN system_trx USING (trxid)
)
SELECT DISTINCT f.filename, f.line_no, trxid, f.amount,
       k.filename AS kept_filename, k.amount AS kept_amount,
       f.amount IS DISTINCT FROM k.amount AS amount_differs,
       f.type IS DISTINCT FROM k.type AS type_differs,
       f.transactiontime IS DISTINCT FROM k.transactiontime AS time_differs
FROM system_feed f JOIN kept k USING (trxid)
WHERE amount_differs OR type_differs OR time_differs
