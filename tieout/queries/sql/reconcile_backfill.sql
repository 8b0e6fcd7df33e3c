WITH runs AS (
    SELECT filename, count(*) FILTER (side = 'system') AS system_added,
           count(*) FILTER (side = 'bank') AS bank_added
    FROM (SELECT filename FROM system_feed UNION SELECT reconcilefile FROM bank_feed)
    LEFT JOIN added_items ON file = filename
    GROUP BY filename
)
SELECT filename, system_added, bank_added,
       count(id) AS processed,
       count(partner_id) AS matched,
       count(id) - count(partner_id) AS unmatched,
       sum(amount)::DECIMAL(22, 2) AS sum_all,
       (sum(amount) FILTER (partner_id IS NOT NULL))::DECIMAL(22, 2) AS sum_matched,
       (sum_all - sum_matched)::DECIMAL(22, 2) AS total_discrepancies
FROM runs
LEFT JOIN merged_transactions
  ON file = filename AND day BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
GROUP BY filename, system_added, bank_added
