-- The data lines of every version of every series file, with the version's first bad line.
WITH versions AS (
    SELECT *, modified_at = max(modified_at) OVER (PARTITION BY target, hit, file_name) AS is_latest,
           string_split_regex(content, '\r\n|\r|\n') AS lines
    FROM (SELECT DISTINCT * FROM xvg_files)
), numbered AS (
    SELECT target, hit, file_name, modified_at, is_latest,
           generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM versions
), parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(f, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
                    THEN f::DOUBLE END FOR f IN regexp_extract_all(line, '[^[:space:]]+')] AS numbers
    FROM numbered WHERE line[1] NOT IN ('#', '@')
)
SELECT * EXCLUDE (numbers), numbers[1] AS x, numbers[2] AS y, x IS NULL OR y IS NULL AS is_bad,
       min(CASE WHEN is_bad THEN line_no END) OVER (PARTITION BY target, hit, file_name, modified_at) AS first_bad
FROM parsed WHERE len(numbers) >= 2
