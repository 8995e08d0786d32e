-- uses: landscape_basins
WITH moves AS (
    SELECT target, hit, basin_x AS from_x, basin_y AS from_y,
           lead(basin_x) OVER in_time AS to_x, lead(basin_y) OVER in_time AS to_y
    FROM binned_points JOIN landscape_basins USING (target, hit, bin_x, bin_y)
    WINDOW in_time AS (PARTITION BY target, hit ORDER BY time_ps)
)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY target, hit, from_x, from_y) AS probability
FROM (SELECT *, count(*) AS n_moves FROM moves WHERE to_x IS NOT NULL GROUP BY ALL)
