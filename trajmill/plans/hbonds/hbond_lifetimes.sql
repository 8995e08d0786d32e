-- uses: hbond_runs
SELECT target, hit, length_frames, count(*) AS n_runs,
       count(*) / sum(count(*)) OVER (PARTITION BY target, hit) AS run_share
FROM hbond_runs GROUP BY target, hit, length_frames
