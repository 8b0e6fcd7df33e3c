SELECT id AS trxid, partner_id AS uniqueidentifier, file, day, type, amount
FROM feed_transactions
WHERE partner_id IS NOT NULL
