WITH latest AS (
    SELECT target, hit, string_split_regex(content, '\r\n|\r|\n') AS lines
    FROM setup_files WHERE file_name = 'index.ndx'
    QUALIFY row_number() OVER (PARTITION BY target, hit ORDER BY modified_at DESC) = 1
), numbered AS (
    SELECT target, hit, generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lines), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line
    FROM latest
), grouped AS (
    SELECT *, starts_with(line, '[') AND ends_with(line, ']') AS is_header,
           (sum(is_header::INT) OVER (PARTITION BY target, hit ORDER BY line_no) - 1)::INT AS group_no
    FROM numbered
), tokens AS (
    SELECT target, hit, group_no, unnest(regexp_extract_all(line, '[^[:space:]]+')) AS token
    FROM grouped WHERE NOT is_header
)
SELECT DISTINCT target, hit, group_no, try_cast(token AS BIGINT) AS atom_id,
       regexp_replace(line, '^\[[[:space:]]*|[[:space:]]*\]$', '', 'g') AS group_name
FROM tokens JOIN (SELECT * FROM grouped WHERE is_header) USING (target, hit, group_no)
WHERE regexp_full_match(token, '[0-9]{1,18}')
