-- uses: hbond_pairs
WITH grouped AS (
    SELECT target, hit FROM index_groups_read WHERE group_no IN (1, 13) GROUP BY ALL HAVING count(DISTINCT group_no) = 2
), ligand AS (
    SELECT target, hit, atom_id AS donor_atom, group_no FROM index_groups_read WHERE group_no = 13
)
SELECT target, hit, frame, time_ps / 1000 AS time_ns, count(angle) AS n_hbonds, count(group_no) AS n_ligand_donor
FROM sound_frames
JOIN grouped USING (target, hit)
LEFT JOIN hbond_pairs USING (target, hit, frame)
LEFT JOIN ligand USING (target, hit, donor_atom)
GROUP BY ALL
