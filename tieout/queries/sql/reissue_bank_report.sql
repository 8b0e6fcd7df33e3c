SELECT id AS uniqueidentifier, amount, type, bank, day AS date, file AS reconcilefile
FROM run ANTI JOIN reconciliation_map ON id = uniqueidentifier
WHERE bank = 'ZINTARA'
