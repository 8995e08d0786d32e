-- uses: series_lines
SELECT target, hit, file_name, line_no, x, y
FROM series_lines WHERE is_latest AND (first_bad IS NULL OR line_no < first_bad)
