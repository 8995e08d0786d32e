-- uses: stored_hbond_counts
SELECT target, hit, line_no, x AS time_ns, y AS n_hbonds, count(*) OVER near AS n_window,
       avg(y) OVER near AS smooth_mean, min(y) OVER near AS smooth_min, max(y) OVER near AS smooth_max
FROM stored_hbond_counts
WINDOW near AS (PARTITION BY target, hit ORDER BY x RANGE BETWEEN 0.500000001 PRECEDING AND 0.500000001 FOLLOWING)
