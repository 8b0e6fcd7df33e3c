SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Total number of transactions processed', 'Total number of matched transactions',
               'Total number of unmatched transactions', 'Sum amount all transactions',
               'Sum amount matched transactions', 'Total discrepancies']) AS label,
       unnest([processed, matched, processed - matched,
               sum_all, sum_matched, sum_all - sum_matched])::DECIMAL(22, 2) AS value
FROM (
    SELECT count(*) AS processed, count(partner_id) AS matched, sum(amount) AS sum_all,
           sum(amount) FILTER (partner_id IS NOT NULL) AS sum_matched
    FROM run WHERE side = 'system'
)
