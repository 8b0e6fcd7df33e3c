SELECT id AS trxid, amount, day, (clock - day)::INT AS days_open
FROM (SELECT *, (SELECT max(date) FROM bank_feed) AS clock FROM feed_transactions)
WHERE partner_id IS NULL AND clock - day > 3
