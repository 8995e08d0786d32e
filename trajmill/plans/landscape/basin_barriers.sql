-- uses: landscape_minima
WITH RECURSIVE paths AS (
    SELECT target, hit, bin_x, bin_y, g AS height FROM landscape_minima WHERE minimum_rank = 1
    UNION
    SELECT target, hit, next_x, next_y, greatest(height, next_g)
    FROM paths JOIN bin_surroundings USING (target, hit, bin_x, bin_y)
)
SELECT target, hit, bin_x, bin_y, g, min(height) AS saddle_g, min(height - g) AS barrier
FROM landscape_minima LEFT JOIN paths USING (target, hit, bin_x, bin_y)
GROUP BY ALL
