SELECT id AS trxid, amount, type, transactiontime, file AS filename
FROM run ANTI JOIN map_after_run ON id = trxid
WHERE side = 'system'
