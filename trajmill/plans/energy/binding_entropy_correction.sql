-- uses: energy_frame_deltas
WITH frames AS (
    SELECT target, hit, frame, max(delta) FILTER (term = 'TOTAL') AS total,
           max(delta) FILTER (term = 'VDWAALS') + max(delta) FILTER (term = 'EEL') AS e
    FROM energy_frame_deltas GROUP BY ALL HAVING e IS NOT NULL
), peaked AS (
    SELECT *, max(e) OVER (PARTITION BY target, hit) AS peak, 0.0083144621::DOUBLE * 300 / 4.184 AS kt FROM frames
)
SELECT target, hit, count(*) AS n_frames, avg(total) AS mean_energy, stddev_pop(e) AS interaction_std,
       peak - avg(e) + kt * ln(avg(exp((e - peak) / kt))) AS entropy_cost, mean_energy + entropy_cost AS free_energy
FROM peaked GROUP BY target, hit, peak, kt
