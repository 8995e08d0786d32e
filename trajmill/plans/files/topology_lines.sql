-- The original lines of each system's latest topology, and whether the repair changes them.
WITH latest AS (
    SELECT target, hit, string_split(content, chr(10)) AS lines FROM setup_files WHERE file_name = 'topol.top'
    QUALIFY row_number() OVER (PARTITION BY target, hit ORDER BY modified_at DESC) = 1
), numbered AS (
    SELECT target, hit, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS original, len(lines) AS n
    FROM latest
)
SELECT target, hit, line_no, original,
       target IN (SELECT target FROM campaign_targets WHERE fix_topology)
           AND regexp_matches(original, '[[:space:]]4[[:space:]]*$') AS changed
FROM numbered WHERE line_no < n OR original <> ''
