-- uses: energy_terms_upsert
WITH complete AS (
    SELECT * FROM energy_terms_upsert WHERE term <> 'TOTAL'
    QUALIFY count(*) OVER (PARTITION BY target, hit, frame) = 3 * count(DISTINCT term) OVER (PARTITION BY target, hit)
)
SELECT target, hit, frame, coalesce(complete.term, 'TOTAL') AS term,
       round(sum(CASE component WHEN 'complex' THEN energy ELSE -energy END), 6) + 0.0 AS delta
FROM complete
GROUP BY target, hit, frame, ROLLUP (complete.term)
