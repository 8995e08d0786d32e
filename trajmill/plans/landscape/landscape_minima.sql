-- uses: bin_surroundings
SELECT * EXCLUDE (g_level),
       row_number() OVER (PARTITION BY target, hit ORDER BY n_points DESC, bin_x, bin_y)::INT AS minimum_rank
FROM free_energy_grid
JOIN (SELECT target, hit, bin_x, bin_y, max(next_points) AS n_points FROM bin_surroundings GROUP BY ALL)
    USING (target, hit, bin_x, bin_y, n_points)
