SELECT id AS trxid, min(id) OVER posting AS first_trxid, count(*) OVER posting AS copies,
       count(partner_id) OVER posting AS matched_copies, amount, partner_id IS NOT NULL AS matched
FROM status
WHERE transactiontime IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
WINDOW posting AS (PARTITION BY amount, type, transactiontime)
QUALIFY copies > 1
