-- uses: atom_points heavy_atoms water_names
WITH points AS (
    SELECT target, hit, frame, mol_id, resname, xyz, box FROM atom_points JOIN heavy_atoms USING (target, hit, atom_id)
), offsets AS (
    SELECT target, hit, frame, w.mol_id,
           [w.xyz[i] - l.xyz[i] - l.box[i] * round((w.xyz[i] - l.xyz[i]) / l.box[i]) FOR i IN [1, 2, 3]] AS u
    FROM points l JOIN points w USING (target, hit, frame)
    WHERE l.resname = 'MOL' AND w.resname IN (FROM water_names)
), waters AS (
    SELECT target, hit, frame, mol_id, min(sqrt(list_dot_product(u, u))) AS distance FROM offsets GROUP BY ALL
)
SELECT target, hit, frame, time_ps / 1000 AS time_ns, count(*) FILTER (distance <= 0.34) AS n_first_shell,
       count(*) FILTER (distance > 0.34 AND distance <= 0.5) AS n_second_shell
FROM waters JOIN sound_frames USING (target, hit, frame)
GROUP BY ALL
