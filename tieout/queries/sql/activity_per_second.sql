SELECT second_start, count(trxid) AS transactions,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
FROM generate_series(TIMESTAMP '2025-03-23', TIMESTAMP '2025-03-30', INTERVAL 1 SECOND)
    AS time_line (second_start)
LEFT JOIN system_trx ON date_trunc('second', transactiontime) = second_start
GROUP BY second_start
