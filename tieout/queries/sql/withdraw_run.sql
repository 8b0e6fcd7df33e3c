WITH withdrawn AS (SELECT side, id FROM items WHERE file = (SELECT max(filename) FROM system_trx))
SELECT side AS source, id, if(w.id IS NULL, 'kept', 'withdrawn') AS status, file, amount,
       NULL::VARCHAR AS partner_id
FROM items LEFT JOIN withdrawn w USING (side, id)
UNION ALL
SELECT 'map', trxid, if(coalesce(s.id, b.id) IS NULL, 'kept', 'withdrawn'), NULL, NULL,
       uniqueidentifier
FROM reconciliation_map
LEFT JOIN (FROM withdrawn WHERE side = 'system') s ON s.id = trxid
LEFT JOIN (FROM withdrawn WHERE side = 'bank') b ON b.id = uniqueidentifier
