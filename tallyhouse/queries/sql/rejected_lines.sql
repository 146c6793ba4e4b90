SELECT 'year' AS file_kind, line_id, file_name, line_text, reason
FROM ($judged_year_lines)
WHERE reason IS NOT NULL AND report_year BETWEEN 1880 AND 2017
UNION ALL
SELECT 'state', line_id, file_name, line_text, reason FROM ($judged_state_lines) WHERE reason IS NOT NULL
