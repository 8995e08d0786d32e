-- The periodic distance of every ligand atom to every protein atom, by brute force, up to the longest reach.
-- uses: sound_positions amino_acids
SELECT target, hit, frame, l.atom_id AS ligand_atom, p.atom_id AS protein_atom,
       sqrt((p.x - l.x - l.lx * round((p.x - l.x) / l.lx)) ^ 2 + (p.y - l.y - l.ly * round((p.y - l.y) / l.ly)) ^ 2
            + (p.z - l.z - l.lz * round((p.z - l.z) / l.lz)) ^ 2) AS distance
FROM sound_positions l JOIN sound_positions p USING (target, hit, frame)
WHERE l.resname = 'MOL' AND p.resname IN (FROM amino_acids)
  AND distance <= (SELECT greatest(0.45, max(max_dist)) FROM interaction_rules)
