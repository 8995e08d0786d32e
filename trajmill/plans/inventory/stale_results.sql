-- uses: system_markers system_requirements
SELECT target, hit, job, result_at, pattern AS newest_input, last_at AS input_at
FROM system_markers JOIN system_requirements USING (target, hit, job)
WHERE last_at > result_at
QUALIFY row_number() OVER (PARTITION BY target, hit, job ORDER BY last_at DESC, pattern) = 1
