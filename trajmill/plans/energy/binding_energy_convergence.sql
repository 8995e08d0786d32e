-- uses: frame_totals
SELECT target, hit, frame, count(*) OVER up_to AS n_frames, avg(delta) OVER up_to AS forward_mean,
       stddev_samp(delta) OVER up_to / sqrt(n_frames) AS forward_error,
       avg(delta) OVER (PARTITION BY target, hit ORDER BY frame DESC) AS backward_mean
FROM frame_totals
WINDOW up_to AS (PARTITION BY target, hit ORDER BY frame)
