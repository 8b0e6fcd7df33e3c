SELECT id AS trxid, earlier.partner_id AS old_uniqueidentifier,
       later.partner_id AS new_uniqueidentifier,
       CASE WHEN earlier.partner_id IS NULL THEN 'gained'
            WHEN later.partner_id IS NULL THEN 'lost' ELSE 'moved' END AS change
FROM merged_transactions later
LEFT JOIN (FROM status WHERE side = 'system') earlier USING (id)
WHERE earlier.partner_id IS DISTINCT FROM later.partner_id
