-- uses: series_lines
SELECT target, hit, file_name, count(*) FILTER (NOT is_bad) AS n_points, count(*) FILTER (is_bad) AS n_bad,
       min(first_bad) AS first_bad_line, min(line) FILTER (line_no = first_bad) AS first_bad_text,
       count(*) FILTER (NOT is_bad AND line_no > first_bad) AS n_recovered
FROM (SELECT DISTINCT target, hit, file_name FROM xvg_files)
LEFT JOIN (SELECT * FROM series_lines WHERE is_latest) USING (target, hit, file_name)
GROUP BY ALL
