-- uses: judged_lines
SELECT
    file_name,
    count(line_no) AS data_lines,
    count(fault) AS bad_lines,
    count(fault) = 0 AS loadable,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
    first(fault ORDER BY line_no) FILTER (fault IS NOT NULL) AS first_fault,
    first(bad_column ORDER BY line_no) FILTER (fault IS NOT NULL) AS first_bad_column
FROM (SELECT DISTINCT file_name FROM handoff_lines) LEFT JOIN judged_lines USING (file_name)
GROUP BY file_name
