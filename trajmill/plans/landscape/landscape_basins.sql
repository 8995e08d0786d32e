-- uses: bin_surroundings
WITH RECURSIVE downhill AS (
    SELECT target, hit, bin_x AS basin_x, bin_y AS basin_y, next_x, next_y FROM bin_surroundings
    QUALIFY row_number() OVER (PARTITION BY target, hit, bin_x, bin_y ORDER BY next_points DESC, next_x, next_y) = 1
), walk AS (
    SELECT target, hit, bin_x, bin_y, n_points, bin_x AS basin_x, bin_y AS basin_y, 0 AS n_steps
    FROM free_energy_grid WHERE n_points > 0
    UNION ALL
    SELECT target, hit, bin_x, bin_y, n_points, next_x, next_y, n_steps + 1
    FROM walk JOIN downhill USING (target, hit, basin_x, basin_y) WHERE next_x <> basin_x OR next_y <> basin_y
)
SELECT target, hit, bin_x, bin_y, basin_x, basin_y, n_steps,
       sum(n_points) OVER (PARTITION BY target, hit, basin_x, basin_y)
           / sum(n_points) OVER (PARTITION BY target, hit) AS basin_share
FROM (SELECT * FROM walk QUALIFY n_steps = max(n_steps) OVER (PARTITION BY target, hit, bin_x, bin_y))
