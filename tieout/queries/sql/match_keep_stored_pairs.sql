WITH kept AS (
    SELECT min(trxid) AS trxid, uniqueidentifier
    FROM reconciliation_map JOIN system_trx s USING (trxid) JOIN bank_trx b USING (uniqueidentifier)
    WHERE filename = reconcilefile AND transactiontime::DATE = date
      AND s.type = b.type AND s.amount = b.amount
    GROUP BY uniqueidentifier
),
rest AS (
    SELECT side, id, file, day, type, amount,
           row_number() OVER (PARTITION BY side, file, day, type, amount ORDER BY id) AS place
    FROM items
    WHERE if(side = 'system', id NOT IN (SELECT trxid FROM kept),
             id NOT IN (SELECT uniqueidentifier FROM kept))
)
SELECT trxid, uniqueidentifier, 'stored' AS origin FROM kept
UNION ALL
SELECT s.id, b.id, 'new'
FROM rest s JOIN rest b USING (file, day, type, amount, place)
WHERE s.side = 'system' AND b.side = 'bank'
