SELECT bank, count(*) AS bank_rows, count(partner_id) AS matched, bank_rows - matched AS missing,
       coalesce(sum(amount) FILTER (partner_id IS NULL AND type = 'DEBIT'), 0)::DECIMAL(22, 2)
           AS missing_debit,
       coalesce(sum(amount) FILTER (partner_id IS NULL AND type <> 'DEBIT'), 0)::DECIMAL(22, 2)
           AS missing_credit
FROM run
WHERE side = 'bank'
GROUP BY bank
