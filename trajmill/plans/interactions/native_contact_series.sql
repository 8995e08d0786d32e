-- uses: ligand_protein_contacts heavy_atoms
WITH contacts AS (
    SELECT * FROM ligand_protein_contacts
    SEMI JOIN (SELECT target, hit, atom_id AS ligand_atom FROM heavy_atoms) USING (target, hit, ligand_atom)
    SEMI JOIN (SELECT target, hit, atom_id AS protein_atom FROM heavy_atoms) USING (target, hit, protein_atom)
), starts AS (
    SELECT target, hit, first(frame ORDER BY abs(time_ps), frame) AS frame FROM sound_frames GROUP BY ALL
), natives AS (
    SELECT target, hit, ligand_atom, protein_atom, true AS is_native
    FROM contacts JOIN starts USING (target, hit, frame)
)
SELECT target, hit, frame, time_ps / 1000 AS time_ns, n_native, count(is_native) AS n_kept,
       count(distance) - count(is_native) AS n_new, count(is_native) / n_native AS kept_share
FROM sound_frames
JOIN (SELECT target, hit, count(*) AS n_native FROM natives GROUP BY ALL) USING (target, hit)
LEFT JOIN contacts USING (target, hit, frame)
LEFT JOIN natives USING (target, hit, ligand_atom, protein_atom)
GROUP BY target, hit, frame, time_ps, n_native
