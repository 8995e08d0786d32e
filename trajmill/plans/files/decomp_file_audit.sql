-- uses: binding_section_lines
WITH files AS (
    SELECT target, hit, count(DISTINCT modified_at) AS n_versions,
           arg_max(coalesce(content, ''), modified_at) = '' AS is_empty
    FROM decomp_files GROUP BY ALL
), counted AS (
    SELECT target, hit, n_versions, is_empty, block_line, title_line,
           count(*) FILTER (kind = 'header') AS n_headers, count(*) FILTER (kind = 'residue') AS n_rows,
           count(*) FILTER (kind = 'ligand') AS n_ligand_rows, count(*) FILTER (kind = 'bad') AS n_bad_lines
    FROM files LEFT JOIN binding_section_bounds USING (target, hit) LEFT JOIN binding_section_lines USING (target, hit)
    GROUP BY ALL
)
SELECT target, hit,
       CASE WHEN is_empty THEN 'empty' WHEN block_line IS NULL THEN 'no_deltas'
            WHEN title_line IS NULL THEN 'no_section' WHEN n_headers = 0 THEN 'no_header'
            WHEN n_rows > 0 THEN 'ok' WHEN n_ligand_rows > 0 THEN 'ligand_only' ELSE 'no_rows' END AS status,
       n_versions, n_rows, n_ligand_rows, n_bad_lines
FROM counted
