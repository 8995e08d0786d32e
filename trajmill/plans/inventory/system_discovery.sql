-- uses: system_files
WITH systems AS (
    SELECT DISTINCT p[1] AS target, p[2] AS hit
    FROM (SELECT string_split(path, '/') AS p FROM file_listing WHERE is_dir)
    WHERE len(p) = 2 AND p[1] IN (SELECT target FROM campaign_targets) AND starts_with(p[2], 'Hit')
), files AS (
    SELECT target, hit, name, max(size_bytes) AS size_bytes, max(modified_at) AS modified_at
    FROM system_files GROUP BY ALL
)
SELECT target, hit, count(name) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM systems LEFT JOIN files USING (target, hit)
GROUP BY ALL
