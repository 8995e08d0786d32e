-- Each point with its bin and the extent of its system's grid.
-- uses: pc_series_combine
WITH extents AS (
    SELECT target, hit, min(pc1) AS low1, max(pc1) - min(pc1) AS span1, min(pc2) AS low2, max(pc2) - min(pc2) AS span2
    FROM pc_series_combine GROUP BY ALL HAVING span1 > 0 AND span2 > 0
)
SELECT *, least(31, floor(32 * (pc1 - low1) / span1 + 1e-9))::INT AS bin_x,
       least(31, floor(32 * (pc2 - low2) / span2 + 1e-9))::INT AS bin_y
FROM pc_series_combine JOIN extents USING (target, hit)
