SELECT s.id AS trxid, s.amount AS system_amount, b.id AS uniqueidentifier,
       b.amount AS bank_amount, abs(s.amount - b.amount)::DECIMAL(13, 2) AS difference
FROM open_items s
LEFT JOIN leftovers b
  ON b.side = 'bank' AND b.file = s.file AND b.day = s.day AND b.type = s.type
 AND s.amount IS NOT NULL
WHERE s.side = 'system'
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY difference, b.amount, b.id) = 1
