-- uses: decomposition_lines
WITH marked AS (
    SELECT *, line IN ('Complex:', 'Receptor:', 'Ligand:', 'DELTAS:') AS is_block,
           ends_with(line, ' Energy Decomposition:') AS is_title
    FROM decomposition_lines
), placed AS (
    SELECT *, arg_max(line, line_no) FILTER (is_block) OVER above AS block_text,
           arg_max(line, line_no) FILTER (is_block OR is_title OR line = '') OVER above AS border_text,
           max(line_no) FILTER (is_block OR is_title OR line = '') OVER above AS border_line,
           max(line_no) FILTER (is_header) OVER above AS header_line
    FROM marked WINDOW above AS (PARTITION BY target, hit ORDER BY line_no)
), terms AS (
    SELECT target, hit, line_no AS header_line, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS term
    FROM decomposition_lines WHERE is_header
)
SELECT target, hit, line_no, field_no, block_text[:-2] AS block, border_text[:-23] AS section_name,
       fields[1] AS raw_residue, term,
       numbers[field_no] AS mean_energy, numbers[field_no + 1] AS std_dev, numbers[field_no + 2] AS std_error
FROM placed JOIN terms USING (target, hit, header_line)
WHERE block_text IS NOT NULL AND ends_with(border_text, ' Energy Decomposition:') AND header_line > border_line
  AND NOT is_header AND field_no > 1 AND term <> '' AND list_count(numbers[field_no:field_no + 2]) = 3
