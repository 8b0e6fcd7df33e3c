SELECT uniqueidentifier, count(*) AS entries, min(trxid) AS first_trxid, max(trxid) AS last_trxid,
       sum(s.amount)::DECIMAL(22, 2) AS claimed_amount, b.bank, b.amount AS bank_amount
FROM reconciliation_map
LEFT JOIN system_trx s USING (trxid)
LEFT JOIN bank_trx b USING (uniqueidentifier)
WHERE uniqueidentifier IS NOT NULL
GROUP BY ALL
HAVING entries > 1
