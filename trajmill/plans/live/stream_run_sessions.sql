WITH gaps AS (
    SELECT *,
           epoch_us(written_at) - lag(epoch_us(written_at)) OVER (PARTITION BY target, hit ORDER BY written_at) AS gap
    FROM (SELECT DISTINCT target, hit, frame, written_at FROM traj_frames)
), sessions AS (
    SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY target, hit ORDER BY written_at) AS session FROM gaps
)
SELECT target, hit, min(written_at) AS started_at, max(written_at) AS ended_at, count(*) AS n_frames,
       min(frame) AS first_frame, max(frame) AS last_frame
FROM sessions GROUP BY target, hit, session
