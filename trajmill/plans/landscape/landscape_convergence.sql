-- uses: binned_points
WITH halves AS (
    SELECT *, count(*) OVER (PARTITION BY target, hit) AS n_points,
           row_number() OVER (PARTITION BY target, hit ORDER BY time_ps) <= n_points // 2 AS is_early
    FROM binned_points
), shares AS (
    SELECT target, hit, n_points, count(*) FILTER (is_early) / (n_points // 2) AS early,
           count(*) FILTER (NOT is_early) / (n_points - n_points // 2) AS late
    FROM halves GROUP BY target, hit, n_points, bin_x, bin_y
)
SELECT target, hit, n_points, sum(least(early, late)) AS overlap, count(*)::INT AS n_bins,
       (count(*) FILTER (early = 0))::INT AS n_new_bins
FROM shares GROUP BY ALL
