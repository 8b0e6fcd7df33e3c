SELECT filename, line_no, id AS trxid, amount, type, moment AS transactiontime
FROM judged_lines
WHERE side = 'system' AND reason IS NULL
