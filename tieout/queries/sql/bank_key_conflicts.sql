WITH kept AS (
    FROM bank_trx UNION ALL BY NAME FROM bank_firsts ANTI JOIN bank_trx USING (uniqueidentifier)
)
SELECT DISTINCT f.reconcilefile, f.filename, f.line_no, uniqueidentifier, f.bank,
       CASE WHEN f.bank <> k.bank THEN 'other_bank'
            WHEN f.amount IS DISTINCT FROM k.amount OR f.type <> k.type
              OR f.date IS DISTINCT FROM k.date THEN 'changed'
            WHEN f.reconcilefile <> k.reconcilefile THEN 'other_run' END AS reason,
       k.bank AS kept_bank, k.reconcilefile AS kept_reconcilefile
FROM bank_feed_rows f JOIN kept k USING (uniqueidentifier)
WHERE reason IS NOT NULL
