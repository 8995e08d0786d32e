-- uses: system_energies heavy_atoms
SELECT target, hit, mean_energy, n_heavy_atoms, -mean_energy / n_heavy_atoms AS efficiency,
       row_number() OVER (PARTITION BY target ORDER BY round(mean_energy / n_heavy_atoms, 9), hit) AS efficiency_rank
FROM system_energies
JOIN (SELECT target, hit, count(*) AS n_heavy_atoms FROM heavy_atoms WHERE resname = 'MOL' GROUP BY ALL)
    USING (target, hit)
WHERE target IN (SELECT target FROM campaign_targets) AND starts_with(hit, 'Hit')
