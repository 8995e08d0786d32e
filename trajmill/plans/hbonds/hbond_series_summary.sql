-- uses: stored_hbond_counts
WITH stretches AS (
    SELECT *, count(*) FILTER (y > 0) OVER (PARTITION BY target, hit ORDER BY line_no) AS stretch
    FROM stored_hbond_counts
), breaks AS (
    SELECT *, count(*) FILTER (y <= 0) OVER (PARTITION BY target, hit, stretch) AS break_length FROM stretches
)
SELECT target, hit, count(*) AS n_points, max(x) - min(x) AS span_ns, avg(y) AS mean_hbonds,
       median(y) AS median_hbonds, max(y) AS max_hbonds, stddev_samp(y) AS std_hbonds,
       avg((y > 0)::INT) AS bonded_share, max(break_length) AS longest_break
FROM breaks GROUP BY ALL
