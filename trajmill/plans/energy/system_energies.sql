-- The mean binding energy of each system, with its standard error.
-- uses: frame_totals
SELECT target, hit, count(*) AS n_frames, avg(delta) AS mean_energy, stddev_samp(delta) / sqrt(count(*)) AS std_error
FROM frame_totals GROUP BY ALL
