-- uses: system_energies
SELECT target, hit, coalesce(n_frames, 0) AS n_complete, n_seen - n_complete AS n_open, mean_energy, std_error
FROM (SELECT target, hit, count(DISTINCT frame) AS n_seen FROM energy_terms GROUP BY ALL)
LEFT JOIN system_energies USING (target, hit)
