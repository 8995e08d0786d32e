-- Every line of the binding section with its kind.
-- uses: decomposition_lines binding_section_bounds
WITH section AS (
    SELECT *, last_value(CASE WHEN is_header THEN list_position(fields, 'TOTAL') END IGNORE NULLS) OVER above AS place
    FROM decomposition_lines JOIN binding_section_bounds USING (target, hit)
    WHERE line_no > title_line
    WINDOW above AS (PARTITION BY target, hit ORDER BY line_no)
    QUALIFY NOT bool_or(line = '') OVER above
)
SELECT target, hit, line_no, fields[1] AS raw_residue, numbers[place] AS energy, numbers[place + 2] AS std_error,
       CASE WHEN is_header THEN 'header'
            WHEN fields[1] = '' AND list_contains(fields, 'Avg.') THEN 'subheader'
            WHEN energy IS NULL OR std_error IS NULL THEN 'bad'
            WHEN fields[1] ILIKE '%MOL%' THEN 'ligand'
            ELSE 'residue' END AS kind
FROM section
