WITH asked AS (
    SELECT request_id, coalesce(filename, (SELECT max(filename) FROM system_trx)) AS filename,
           [CASE WHEN regexp_full_match(typed, '\d{4}(-\d\d-|/\d\d/)\d\d')
                 THEN try_cast(typed AS DATE) END FOR typed IN [fromdate, todate]] AS days,
           list_count(days) = 2 AS valid
    FROM run_requests
),
summaries AS (
    SELECT request_id,
           count(id) AS processed,
           count(partner_id) AS matched,
           count(id) - count(partner_id) AS unmatched,
           sum(amount)::DECIMAL(22, 2) AS sum_all,
           (sum(amount) FILTER (partner_id IS NOT NULL))::DECIMAL(22, 2) AS sum_matched,
           (sum_all - sum_matched)::DECIMAL(22, 2) AS total_discrepancies
    FROM asked
    LEFT JOIN status ON side = 'system' AND file = filename AND day BETWEEN days[1] AND days[2]
    WHERE valid
    GROUP BY request_id
)
SELECT request_id, valid, filename, summaries.* EXCLUDE (request_id)
FROM asked LEFT JOIN summaries USING (request_id)
