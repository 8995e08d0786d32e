-- uses: pc_series_combine
WITH centred AS (
    SELECT *, pc1 - avg(pc1) OVER run AS d1, pc2 - avg(pc2) OVER run AS d2,
           pi() * (row_number() OVER (run ORDER BY time_ps) - 0.5) / count(*) OVER run AS phase
    FROM pc_series_combine WINDOW run AS (PARTITION BY target, hit)
)
SELECT target, hit, count(*) AS n_points,
       if(min(pc1) < max(pc1), 2 * sum(d1 * cos(phase)) ^ 2 / n_points / sum(d1 * d1), NULL) AS cosine_pc1,
       if(min(pc2) < max(pc2), 2 * sum(d2 * cos(2 * phase)) ^ 2 / n_points / sum(d2 * d2), NULL) AS cosine_pc2
FROM centred GROUP BY target, hit HAVING count(*) > 2
