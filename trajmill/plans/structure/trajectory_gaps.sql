-- uses: trajectory_ingest
WITH numbers AS (
    SELECT target, hit, unnest(generate_series(min(frame), max(frame))) AS frame
    FROM (SELECT target, hit, frame FROM traj_frames UNION SELECT target, hit, frame FROM trajectory_ingest)
    GROUP BY target, hit
), lacking AS (
    SELECT *, frame - row_number() OVER (PARTITION BY target, hit ORDER BY frame) AS gap
    FROM numbers LEFT JOIN trajectory_ingest USING (target, hit, frame) WHERE status IS DISTINCT FROM 'sound'
)
SELECT target, hit, min(frame) AS first_frame, max(frame) AS last_frame, count(status) AS n_unsound
FROM lacking GROUP BY target, hit, gap
