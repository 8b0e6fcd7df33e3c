SELECT file, section, reason, count(*) AS row_count,
       coalesce(sum(effect * if(type = 'DEBIT', -amount, amount)), 0)::DECIMAL(22, 2) AS net_amount
FROM (
    SELECT file, side AS section, NULL AS reason, 1 AS effect, type, amount FROM items
    UNION ALL
    SELECT file, side || '_only', reason, if(side = 'system', -1, 1), type, amount
    FROM explained_items
)
GROUP BY file, section, reason
