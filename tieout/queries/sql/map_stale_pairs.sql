SELECT id AS trxid, amount, m.uniqueidentifier AS stored_uniqueidentifier, p.trxid AS taken_by
FROM run
JOIN reconciliation_map m ON m.trxid = id
LEFT JOIN run_pairs p ON p.uniqueidentifier = m.uniqueidentifier
WHERE side = 'system' AND partner_id IS NULL
