-- uses: system_requirements
SELECT target, hit, job, max(first_at) AS ready_at
FROM system_requirements GROUP BY ALL HAVING count(first_at) = count(*)
