SELECT uniqueidentifier, amount, type, bank, date, reconcilefile
FROM bank_firsts ANTI JOIN bank_trx USING (uniqueidentifier)
