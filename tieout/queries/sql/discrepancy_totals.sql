WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side, file, day, type ORDER BY amount, id) AS place
    FROM leftovers
),
all_pairs AS (
    SELECT file, bank, true AS exact, 0 AS excess
    FROM status WHERE side = 'bank' AND partner_id IS NOT NULL
    UNION ALL
    SELECT file, b.bank, false, s.amount - b.amount
    FROM ranked s JOIN ranked b USING (file, day, type, place)
    WHERE s.side = 'system' AND b.side = 'bank'
)
SELECT file, bank,
       count(*) FILTER (exact) AS exact_pairs,
       count(*) FILTER (NOT exact) AS inexact_pairs,
       sum(abs(excess))::DECIMAL(22, 2) AS total_discrepancy,
       sum(excess)::DECIMAL(22, 2) AS net_discrepancy,
       max(abs(excess))::DECIMAL(13, 2) AS largest_discrepancy
FROM all_pairs
GROUP BY file, bank
