-- uses: topology_lines
WITH headers AS (
    SELECT target, hit, line_no, regexp_extract(original, '\[[[:space:]]*(.*?)[[:space:]]*\]', 1) AS title
    FROM topology_lines WHERE regexp_matches(original, '^[[:space:]]*\[.*\]')
)
SELECT target, hit, coalesce(title, '') AS section_name, count(*) AS n_changed,
       count(*) FILTER (title IS DISTINCT FROM 'dihedrals' OR contains(original, ';')
                        OR len(regexp_extract_all(original, '[^[:space:]]+')) <> 5) AS n_suspect,
       min(line_no) AS first_line_no
FROM topology_lines ASOF LEFT JOIN headers USING (target, hit, line_no)
WHERE changed
GROUP BY ALL
