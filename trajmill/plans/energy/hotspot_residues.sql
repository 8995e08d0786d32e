-- uses: decomp_top_residues
WITH per_hit AS (
    SELECT target, hit, residue, sum(energy) AS value FROM decomp_residue_energies WHERE isfinite(energy) GROUP BY ALL
), ranks AS (
    SELECT target, hit, residue, min(residue_rank) AS best FROM decomp_top_residues WHERE isfinite(energy) GROUP BY ALL
)
SELECT target, residue, count(*) AS n_hits, avg(value) AS mean_energy, median(value) AS median_energy,
       min(value) AS best_energy, count(best) AS n_top, count(*) FILTER (best = 1) AS n_strongest
FROM per_hit LEFT JOIN ranks USING (target, hit, residue)
GROUP BY ALL
