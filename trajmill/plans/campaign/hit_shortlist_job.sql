-- uses: hit_scorecard
WITH RECURSIVE hits AS (
    SELECT target, hit, binding_energy, mean_hbonds, mean_rmsf, round(binding_energy, 9) AS a,
           coalesce(-round(mean_hbonds, 9), 'NaN') AS b, coalesce(round(mean_rmsf, 9), 'NaN') AS c
    FROM hit_scorecard WHERE binding_energy IS NOT NULL
), beats AS (
    SELECT target, w.hit AS winner, l.hit FROM hits w JOIN hits l USING (target)
    WHERE w.a <= l.a AND w.b <= l.b AND w.c <= l.c AND (w.a < l.a OR w.b < l.b OR w.c < l.c)
), chains AS (
    SELECT target, hit, 1 AS length FROM hits
    UNION
    SELECT b.target, b.hit, length + 1 FROM chains c JOIN beats b ON b.target = c.target AND b.winner = c.hit
)
SELECT target, hit, binding_energy, mean_hbonds, mean_rmsf, count(DISTINCT winner) AS n_beaten_by, max(length) AS tier
FROM hits JOIN chains USING (target, hit) LEFT JOIN beats USING (target, hit)
GROUP BY ALL
