WITH files AS (
    SELECT side, filename, count(*) FILTER (line_no <> 1) AS data_lines,
           count(judged.reason) AS bad_lines, count(added.id) AS inserted
    FROM delivered_lines
    LEFT JOIN judged_lines judged USING (side, filename, line_no)
    LEFT JOIN (FROM first_lines ANTI JOIN items USING (side, id)) added
        USING (side, filename, line_no)
    GROUP BY ALL
)
SELECT side, filename,
       CASE WHEN NOT suffix(filename, '.csv') THEN 'ignored'
            WHEN bad_lines > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       data_lines, bad_lines, inserted, if(status = 'loaded', data_lines - inserted, 0) AS skipped
FROM files
