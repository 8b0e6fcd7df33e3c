SELECT trxid, amount, type, transactiontime, filename
FROM system_firsts ANTI JOIN system_trx USING (trxid)
