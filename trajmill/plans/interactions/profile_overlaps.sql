-- For every two hits of a target, a hit with itself included, the sizes of their profiles' intersection and union.
-- uses: fingerprint_occupancy
WITH profiles AS (
    SELECT target, hit, list(DISTINCT [residue, interaction]) AS features
    FROM fingerprint_occupancy WHERE 100 * n_present > 15 * n_frames GROUP BY ALL
)
SELECT target, a.hit, b.hit AS other, len(list_intersect(a.features, b.features)) AS n_shared,
       len(a.features) + len(b.features) - n_shared AS n_either
FROM profiles a JOIN profiles b USING (target)
