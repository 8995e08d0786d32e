-- uses: profile_overlaps system_energies
WITH RECURSIVE reached(target, hit, member) AS (
    SELECT target, hit, hit FROM profile_overlaps
    UNION
    SELECT r.target, r.hit, other FROM reached r JOIN profile_overlaps o ON o.target = r.target AND o.hit = r.member
    WHERE 5 * n_shared >= 4 * n_either
)
SELECT r.target, r.hit, min(member) AS family, count(*) AS family_size,
       first(e.hit ORDER BY round(mean_energy, 9) NULLS LAST, member) AS best_hit
FROM reached r LEFT JOIN system_energies e ON e.target = r.target AND e.hit = r.member
GROUP BY ALL
