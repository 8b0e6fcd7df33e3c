SELECT id AS trxid, partner_id AS uniqueidentifier, amount, type, partner_bank AS bank,
       day AS date, transactiontime
FROM run
WHERE side = 'system' AND partner_id IS NOT NULL
