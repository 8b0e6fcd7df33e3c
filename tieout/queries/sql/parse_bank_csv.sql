SELECT filename, line_no, id AS uniqueidentifier, amount, moment::DATE AS date,
       upper(split_part(filename, '_', 1)) AS bank
FROM judged_lines
WHERE side = 'bank' AND reason IS NULL
