-- uses: energy_frame_deltas
SELECT target, hit, term, count(*) AS n_frames, avg(delta) AS mean_delta, stddev_samp(delta) AS std_dev,
       stddev_samp(delta) / sqrt(count(*)) AS std_error
FROM energy_frame_deltas GROUP BY ALL
