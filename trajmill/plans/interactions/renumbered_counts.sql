-- Frame counts per interaction under the structure's residue labels.
-- uses: fingerprint_occupancy residue_renumber_map
SELECT target, hit, coalesce(structure_label, topology_label) AS residue, interaction, n_frames, sum(n_present) AS n
FROM (SELECT * EXCLUDE (residue), split_part(residue, '.', 1) AS topology_label FROM fingerprint_occupancy)
LEFT JOIN residue_renumber_map USING (target, hit, topology_label)
GROUP BY ALL
