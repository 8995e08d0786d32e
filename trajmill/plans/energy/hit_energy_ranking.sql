-- uses: system_energies
SELECT *, row_number() OVER best_first AS hit_rank, mean_energy - first(mean_energy) OVER best_first AS gap_to_best
FROM system_energies
WHERE target IN (SELECT target FROM campaign_targets) AND starts_with(hit, 'Hit')
WINDOW best_first AS (PARTITION BY target ORDER BY round(mean_energy, 9), hit)
