SELECT trxid, uniqueidentifier
FROM reconciliation_map
ANTI JOIN (FROM run WHERE side = 'system') s ON trxid = s.id
ANTI JOIN (FROM run WHERE side = 'bank') b ON uniqueidentifier = b.id
UNION ALL
SELECT * FROM run_pairs
