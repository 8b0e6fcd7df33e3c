SELECT m.trxid, m.uniqueidentifier,
       CASE WHEN s.trxid IS NULL THEN 'no_system_row'
            WHEN b.uniqueidentifier IS NULL THEN 'no_bank_row'
            WHEN (filename = reconcilefile) IS NOT TRUE THEN 'file'
            WHEN (transactiontime::DATE = date) IS NOT TRUE THEN 'day'
            WHEN (s.type = b.type) IS NOT TRUE THEN 'type'
            WHEN (s.amount = b.amount) IS NOT TRUE THEN 'amount' END AS problem
FROM reconciliation_map m
LEFT JOIN system_trx s ON s.trxid = m.trxid
LEFT JOIN bank_trx b ON b.uniqueidentifier = m.uniqueidentifier
WHERE problem IS NOT NULL
