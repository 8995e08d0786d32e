-- The stripped lines of each system's latest decomposition file, with their fields as text and as numbers.
WITH latest AS (
    SELECT target, hit, string_split_regex(content, '\r\n|\r|\n') AS lines FROM decomp_files
    QUALIFY row_number() OVER (PARTITION BY target, hit ORDER BY modified_at DESC) = 1
), numbered AS (
    SELECT target, hit, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line
    FROM latest
)
SELECT *, list_has_all(fields, ['Residue', 'TOTAL']) AS is_header,
       [CASE WHEN regexp_full_match(f, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
             THEN f::DOUBLE END FOR f IN fields] AS numbers
FROM (SELECT *, string_split_regex(line, '[[:space:]]*,[[:space:]]*') AS fields FROM numbered)
