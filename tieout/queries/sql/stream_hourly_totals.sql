SELECT date_trunc('hour', transactiontime) AS hour_start, count(*) AS transactions,
       coalesce(sum(amount) FILTER (type = 'DEBIT'), 0)::DECIMAL(22, 2) AS debit_amount,
       coalesce(sum(amount) FILTER (type = 'CREDIT'), 0)::DECIMAL(22, 2) AS credit_amount,
       count(*) FILTER ((type IN ('DEBIT', 'CREDIT')) IS NOT TRUE) AS other_rows
FROM system_firsts
WHERE transactiontime IS NOT NULL
GROUP BY hour_start
