-- uses: system_requirements
SELECT target, hit, job, bool_and(first_name IS NOT NULL) AS ready,
       coalesce(string_agg(pattern, ',' ORDER BY pattern) FILTER (first_name IS NULL), '') AS missing,
       min(first_name) FILTER (pattern = 'frame*.pdb') AS structure_file
FROM system_requirements
GROUP BY ALL
