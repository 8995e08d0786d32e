-- uses: counted_cells
WITH touches AS (
    SELECT *, frame - dense_rank() OVER (PARTITION BY target, hit, residue ORDER BY frame) AS visit FROM counted_cells
)
SELECT target, hit, residue, count(*) AS n_visits, avg(n) AS mean_frames, max(n) AS max_frames
FROM (SELECT target, hit, residue, visit, count(DISTINCT frame) AS n FROM touches GROUP BY ALL)
GROUP BY ALL
