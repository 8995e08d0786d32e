-- uses: series_lines
SELECT target, hit, file_name, modified_at, line_no, x, y
FROM series_lines WHERE first_bad IS NULL OR line_no < first_bad
