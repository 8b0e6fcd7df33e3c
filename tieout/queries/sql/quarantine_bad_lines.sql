SELECT side, filename, line_no, line, reason FROM judged_lines WHERE reason IS NOT NULL
