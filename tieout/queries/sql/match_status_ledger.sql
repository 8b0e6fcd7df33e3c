SELECT side, id, file, day, type, amount, if(partner_id IS NULL, 'open', 'matched') AS status,
       partner_id, coalesce(bank, partner_bank) AS bank
FROM status
