WITH last_sent AS (
    SELECT 'system' AS side, trxid AS id, '' AS sender, amount, type, transactiontime AS moment
    FROM system_feed
    QUALIFY row_number() OVER (PARTITION BY trxid ORDER BY filename DESC, line_no DESC) = 1
    UNION ALL
    SELECT 'bank', uniqueidentifier, bank, amount, type, date FROM bank_feed_rows
    QUALIFY row_number() OVER (
        PARTITION BY uniqueidentifier, bank ORDER BY reconcilefile DESC, filename DESC, line_no DESC
    ) = 1
),
imported AS (
    SELECT side, id, coalesce(bank, '') AS sender, file, amount, type,
           coalesce(transactiontime, day) AS moment
    FROM items
    UNION ALL
    SELECT 'system', trxid, '', filename, amount, type, transactiontime
    FROM system_firsts ANTI JOIN system_trx USING (trxid)
    UNION ALL
    SELECT 'bank', uniqueidentifier, bank, reconcilefile, amount, type, date
    FROM bank_firsts ANTI JOIN bank_trx USING (uniqueidentifier)
),
states AS (
    SELECT false AS restated, false AS corrected, side, id, file, amount, type, moment::DATE AS day
    FROM imported
    UNION ALL
    SELECT true, false, side, id, file, amount, type, moment::DATE
    FROM imported ANTI JOIN last_sent USING (side, id, sender)
    UNION ALL
    SELECT true, (i.amount, i.type, i.moment) IS DISTINCT FROM (l.amount, l.type, l.moment),
           side, id, file, l.amount, l.type, l.moment::DATE
    FROM imported i JOIN last_sent l USING (side, id, sender)
),
judged AS (
    SELECT *, side = 'system' AND day IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
              AND row_number() OVER (PARTITION BY restated, file, day, type, amount, side ORDER BY id)
               <= count(*) FILTER (side = 'bank') OVER (PARTITION BY restated, file, day, type, amount)
              AS paired
    FROM states
)
SELECT file,
       count(*) FILTER (corrected AND side = 'system') AS system_corrected,
       count(*) FILTER (corrected AND side = 'bank') AS bank_corrected,
       count(*) FILTER (paired AND NOT restated) AS matched_before,
       count(*) FILTER (paired AND restated) AS matched_after,
       coalesce(sum(amount) FILTER (side = 'system' AND NOT paired AND NOT restated), 0)
           ::DECIMAL(22, 2) AS open_amount_before,
       coalesce(sum(amount) FILTER (side = 'system' AND NOT paired AND restated), 0)
           ::DECIMAL(22, 2) AS open_amount_after
FROM judged GROUP BY file
