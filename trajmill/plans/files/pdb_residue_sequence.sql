-- uses: amino_acids
WITH chosen AS (
    SELECT target, hit, file_name, string_split_regex(content, '\r\n|\r|\n') AS lines
    FROM setup_files WHERE starts_with(file_name, 'frame') AND ends_with(file_name, '.pdb')
    QUALIFY row_number() OVER (PARTITION BY target, hit ORDER BY file_name, modified_at DESC) = 1
), first_model AS (
    SELECT *
    FROM (SELECT target, hit, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM chosen)
    QUALIFY NOT bool_or(starts_with(line, 'END')) OVER (PARTITION BY target, hit ORDER BY line_no)
), residues AS (
    SELECT target, hit, file_name, line[18:20] AS resname, trim(line[22:22], ' ') AS chain,
           try_cast(line[23:26] AS INT) AS resid, trim(line[27:27], ' ') AS insertion_code, min(line_no) AS first_line
    FROM first_model
    WHERE regexp_matches(line, '^(ATOM|HETATM)') AND regexp_full_match(line[23:26], ' *[+-]?[0-9]+ *')
      AND line[18:20] IN (FROM amino_acids)
    GROUP BY ALL
)
SELECT target, hit, row_number() OVER (PARTITION BY target, hit ORDER BY first_line)::INT AS ordinal,
       file_name, resname, chain, resid, insertion_code
FROM residues
