-- uses: atom_points amino_acids
WITH calphas AS (
    SELECT target, hit, frame, atom_id, mol_id, resid, label, xyz, box
    FROM atom_points JOIN topology_atoms USING (target, hit, atom_id)
    WHERE atom_name = 'CA' AND resname IN (FROM amino_acids)
), pairs AS (
    SELECT target, hit, a.atom_id AS atom_a, b.atom_id AS atom_b, a.label AS residue_a, b.label AS residue_b,
           [b.xyz[i] - a.xyz[i] - a.box[i] * round((b.xyz[i] - a.xyz[i]) / a.box[i]) FOR i IN [1, 2, 3]] AS u
    FROM calphas a JOIN calphas b USING (target, hit, frame)
    WHERE a.atom_id < b.atom_id AND (a.mol_id <> b.mol_id OR abs(a.resid - b.resid) >= 3)
)
SELECT target, hit, atom_a, atom_b, residue_a, residue_b, count(*) AS n_present, avg(distance) AS mean_distance,
       count(*) / min(n_frames) AS occupancy
FROM (SELECT *, sqrt(list_dot_product(u, u)) AS distance FROM pairs)
JOIN (SELECT target, hit, count(*) AS n_frames FROM sound_frames GROUP BY ALL) USING (target, hit)
WHERE distance <= 0.8
GROUP BY ALL
