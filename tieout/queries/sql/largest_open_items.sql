SELECT side, id, bank,
       (row_number() OVER (PARTITION BY side, bank ORDER BY abs(amount) DESC, id))::INT AS position,
       amount, type, day
FROM open_items
WHERE amount IS NOT NULL
QUALIFY position <= 100
