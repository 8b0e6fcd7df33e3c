SELECT id AS uniqueidentifier, amount, type, bank, day AS date, file AS reconcilefile
FROM run ANTI JOIN map_after_run ON id = uniqueidentifier
WHERE side = 'bank'
