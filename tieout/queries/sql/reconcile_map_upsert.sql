SELECT trxid, later.uniqueidentifier,
       CASE WHEN earlier.trxid IS NULL THEN 'inserted'
            WHEN earlier.uniqueidentifier IS DISTINCT FROM later.uniqueidentifier THEN 'updated'
            ELSE 'kept' END AS change
FROM map_after_run later LEFT JOIN reconciliation_map earlier USING (trxid)
