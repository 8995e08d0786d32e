-- uses: system_energies
SELECT a.target AS target_a, b.target AS target_b, hit, a.mean_energy AS energy_a, b.mean_energy AS energy_b,
       energy_a - energy_b AS selectivity, greatest(energy_a, energy_b) AS weaker_energy,
       row_number() OVER (PARTITION BY a.target, b.target ORDER BY round(weaker_energy, 9), hit) AS dual_rank
FROM system_energies a JOIN system_energies b USING (hit)
WHERE a.target < b.target
