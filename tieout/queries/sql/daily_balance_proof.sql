WITH daily AS (
    SELECT day,
           count(*) FILTER (side = 'system') AS system_rows,
           count(*) FILTER (side = 'bank') AS bank_rows,
           coalesce(sum(flow) FILTER (side = 'system'), 0)::DECIMAL(22, 2) AS system_net,
           coalesce(sum(flow) FILTER (side = 'bank'), 0)::DECIMAL(22, 2) AS bank_net
    FROM (SELECT *, if(type = 'DEBIT', -amount, amount) AS flow FROM items)
    WHERE day IS NOT NULL
    GROUP BY day
)
SELECT *, (system_net - bank_net)::DECIMAL(22, 2) AS difference,
       (sum(system_net - bank_net) OVER (ORDER BY day))::DECIMAL(22, 2) AS running_difference
FROM daily
