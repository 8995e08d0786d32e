-- uses: system_markers
SELECT target, hit, job, attempted FROM system_markers WHERE result_at IS NULL
