-- uses: atom_points amino_acids water_names
WITH members AS (
    SELECT p.*, {'mol_id': mol_id, 'resid': resid, 'resname': resname} AS residue,
           resname IN (FROM water_names) AS is_water
    FROM atom_points p JOIN topology_atoms USING (target, hit, atom_id)
    WHERE resname IN (FROM water_names UNION FROM amino_acids UNION SELECT 'MOL')
), candidates AS (
    SELECT target, hit, frame, d.atom_id AS bonded_to, d.xyz AS origin,
           if(d.is_water, d.residue, a.residue).mol_id AS water, if(d.is_water, a.residue, d.residue) AS partner,
           [a.xyz[i] - d.xyz[i] - d.box[i] * round((a.xyz[i] - d.xyz[i]) / d.box[i]) FOR i IN [1, 2, 3]] AS u
    FROM members d JOIN members a USING (target, hit, frame)
    WHERE d.is_water <> a.is_water AND list_contains(d.roles, 'donor') AND list_contains(a.roles, 'acceptor')
), with_hydrogens AS (
    SELECT c.*, [xyz[i] - origin[i] - box[i] * round((xyz[i] - origin[i]) / box[i]) FOR i IN [1, 2, 3]] AS v
    FROM candidates c JOIN atom_points USING (target, hit, frame, bonded_to)
    WHERE list_dot_product(u, u) > 0 AND sqrt(list_dot_product(u, u)) <= 0.35
), bonds AS MATERIALIZED (
    SELECT DISTINCT target, hit, frame, water, partner.mol_id, partner.resid, partner.resname FROM with_hydrogens
    WHERE list_dot_product(v, v) > 0 AND degrees(acos(list_cosine_similarity(u, v))) <= 30
)
SELECT target, hit, mol_id, resid, resname, count(DISTINCT frame) AS n_present,
       count(*) / count(DISTINCT frame) AS mean_waters, count(DISTINCT frame) / min(n_frames) AS occupancy
FROM bonds SEMI JOIN (FROM bonds WHERE resname = 'MOL') USING (target, hit, frame, water)
JOIN (SELECT target, hit, count(*) AS n_frames FROM sound_frames GROUP BY ALL) USING (target, hit)
WHERE resname <> 'MOL'
GROUP BY ALL
