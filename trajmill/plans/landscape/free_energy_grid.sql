-- uses: binned_points
WITH bins AS (
    SELECT target, hit, (i // 32)::INT AS bin_x, (i % 32)::INT AS bin_y,
           low1 + (bin_x + 0.5) * span1 / 32 AS pc1, low2 + (bin_y + 0.5) * span2 / 32 AS pc2
    FROM (SELECT DISTINCT target, hit, low1, span1, low2, span2 FROM binned_points), range(1024) AS r(i)
), energies AS (
    SELECT target, hit, bin_x, bin_y, count(*) AS n,
           0.0083144621::DOUBLE * 300 * ln(max(count(*)) OVER (PARTITION BY target, hit) / count(*)) AS energy
    FROM binned_points GROUP BY target, hit, bin_x, bin_y
), filled AS (
    SELECT *, max(energy) OVER (PARTITION BY target, hit) AS g_max
    FROM bins LEFT JOIN energies USING (target, hit, bin_x, bin_y)
)
SELECT target, hit, bin_x, bin_y, pc1, pc2, coalesce(n, 0) AS n_points, coalesce(energy, g_max) AS g,
       if(g_max = 0, 0, least(99, floor(100 * g / g_max + 1e-9)))::INT AS g_level
FROM filled
