-- The stored rows of both sides, numbered by id within their cell and side.
items AS (
    SELECT *, row_number() OVER (PARTITION BY side, file, day, type, amount ORDER BY id) AS place
    FROM (
        SELECT 'system' AS side, trxid AS id, filename AS file, transactiontime::DATE AS day,
               type, amount, NULL AS bank, transactiontime
        FROM system_trx
        UNION ALL
        SELECT 'bank', uniqueidentifier, reconcilefile, date, type, amount, bank, NULL
        FROM bank_trx
    )
),
status AS (
    SELECT a.*, b.id AS partner_id, b.bank AS partner_bank
    FROM items a
    LEFT JOIN items b
      ON a.side <> b.side AND a.file = b.file AND a.day = b.day AND a.type = b.type
     AND a.amount = b.amount AND a.place = b.place
),
open_items AS (SELECT * EXCLUDE (place) FROM status WHERE partner_id IS NULL),
leftovers AS (
    SELECT * FROM open_items WHERE day IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
),
explained_items AS (
    SELECT *, CASE
        WHEN day IS NULL OR type IS NULL OR amount IS NULL THEN 'incomplete'
        WHEN EXISTS (FROM items x WHERE x.side <> o.side AND x.amount = o.amount
                     AND x.day = o.day AND x.type = o.type AND x.file = o.file) THEN 'surplus'
        WHEN EXISTS (FROM leftovers x WHERE x.side <> o.side AND x.amount = o.amount
                     AND x.day = o.day AND x.type = o.type) THEN 'other_file'
        WHEN EXISTS (FROM leftovers x WHERE x.side <> o.side AND x.amount = o.amount
                     AND abs(x.day - o.day) <= 3 AND x.type = o.type) THEN 'other_day'
        WHEN EXISTS (FROM leftovers x WHERE x.side <> o.side AND x.amount = o.amount
                     AND x.day = o.day) THEN 'other_type'
        ELSE 'unexplained' END AS reason
    FROM open_items o
),

-- The newest file within the default period, and the map once its pairs are stored.
run AS (
    SELECT * FROM status
    WHERE file = (SELECT max(filename) FROM system_trx)
      AND day BETWEEN DATE '2025-03-04' AND DATE '2025-03-29'
),
run_pairs AS (
    SELECT id AS trxid, partner_id AS uniqueidentifier
    FROM run WHERE side = 'system' AND partner_id IS NOT NULL
),
map_after_run AS (
    SELECT * FROM run_pairs
    UNION ALL
    SELECT trxid, uniqueidentifier FROM reconciliation_map ANTI JOIN run_pairs USING (trxid)
),

-- The first feed row of each key, and their pairing with nothing stored before.
bank_feed_rows AS (
    SELECT uniqueidentifier, abs(amount) AS amount,
           CASE WHEN bank_feed.amount < 0 THEN 'DEBIT' ELSE 'CREDIT' END AS type,
           upper(split_part(filename, '_', 1)) AS bank, date, reconcilefile, filename, line_no
    FROM bank_feed
),
system_firsts AS (
    SELECT * FROM system_feed
    QUALIFY row_number() OVER (PARTITION BY trxid ORDER BY filename, line_no) = 1
),
bank_firsts AS (
    SELECT * FROM bank_feed_rows
    QUALIFY row_number() OVER (
        PARTITION BY uniqueidentifier ORDER BY reconcilefile, filename, line_no
    ) = 1
),
feed_items AS (
    SELECT *, row_number() OVER (PARTITION BY side, file, day, type, amount ORDER BY id) AS place
    FROM (
        SELECT 'system' AS side, trxid AS id, filename AS file, transactiontime::DATE AS day,
               type, amount
        FROM system_firsts
        UNION ALL
        SELECT 'bank', uniqueidentifier, reconcilefile, date, type, amount FROM bank_firsts
    )
),
feed_transactions AS (
    SELECT s.*, b.id AS partner_id
    FROM (FROM feed_items WHERE side = 'system') s
    LEFT JOIN (FROM feed_items WHERE side = 'bank') b USING (file, day, type, amount, place)
),

-- The stored rows together with the feeds' new keys, and their pairing.
added_items AS (SELECT * FROM feed_items ANTI JOIN items USING (side, id)),
merged_items AS (
    SELECT side, id, file, day, type, amount,
           row_number() OVER (PARTITION BY side, file, day, type, amount ORDER BY id) AS place
    FROM (FROM items UNION ALL BY NAME FROM added_items)
),
merged_transactions AS (
    SELECT s.*, b.id AS partner_id
    FROM (FROM merged_items WHERE side = 'system') s
    LEFT JOIN (FROM merged_items WHERE side = 'bank') b USING (file, day, type, amount, place)
),

-- The delivered lines: split into fields, unquoted, typed and judged.
delivered_lines AS (
    SELECT 'system' AS side, filename, line_no, line FROM system_csv_lines
    UNION ALL
    SELECT 'bank', filename, line_no, line FROM bank_csv_lines
),
split_lines AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM delivered_lines WHERE suffix(filename, '.csv') AND line_no <> 1
),
unquoted_lines AS (
    SELECT *,
           [CASE WHEN prefix(f, '"') THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN fields] AS texts
    FROM split_lines
),
typed_lines AS (
    SELECT *, texts[1] AS id, texts[3] AS type,
           CASE WHEN regexp_full_match(texts[2], '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(texts[2] AS DECIMAL(12, 2)) END AS amount,
           CASE WHEN side = 'system'
                 AND regexp_full_match(
                     texts[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(texts[4] AS TIMESTAMP)
                WHEN side = 'bank' AND regexp_full_match(texts[3], '\d{4}(-\d\d-|/\d\d/)\d\d')
                THEN try_cast(texts[3] AS TIMESTAMP) END AS moment
    FROM unquoted_lines
),
judged_lines AS (
    SELECT side, filename, line_no, line, id, amount, type, moment,
           CASE WHEN len(fields) <> if(side = 'system', 4, 3)
                  OR array_to_string(fields, ',') <> line THEN 'fields'
                WHEN id IS NULL THEN 'key'
                WHEN texts[2] IS NOT NULL AND amount IS NULL THEN 'amount'
                WHEN texts[-1] IS NOT NULL AND moment IS NULL THEN 'date' END AS reason
    FROM typed_lines
),
first_lines AS (
    SELECT * FROM judged_lines
    ANTI JOIN (FROM judged_lines WHERE reason IS NOT NULL) USING (side, filename)
    QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY filename, line_no) = 1
)
