SELECT side, filename, count(*) AS bad_lines, min(line_no) AS first_bad_line,
       arg_min(reason, line_no) AS first_reason
FROM judged_lines
WHERE reason IS NOT NULL
GROUP BY side, filename
