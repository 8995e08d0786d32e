-- uses: ligand_protein_distances atom_points
WITH typed AS (
    SELECT d.target, d.hit, d.frame, l.label AS ligand, p.label AS residue, interaction, min_angle,
           l.xyz AS a, p.xyz AS b, CASE role_lig WHEN 'donor' THEN ligand_atom ELSE protein_atom END AS bonded_to
    FROM ligand_protein_distances d
    JOIN atom_points l ON l.target = d.target AND l.hit = d.hit AND l.frame = d.frame AND l.atom_id = ligand_atom
    JOIN atom_points p ON p.target = d.target AND p.hit = d.hit AND p.frame = d.frame AND p.atom_id = protein_atom
    JOIN interaction_rules
        ON list_contains(l.roles, role_lig) AND list_contains(p.roles, role_prot) AND distance <= max_dist
), seen AS (
    SELECT *, [a[i] - xyz[i] - box[i] * round((a[i] - xyz[i]) / box[i]) FOR i IN [1, 2, 3] IF xyz IS NOT NULL] AS u,
           [b[i] - xyz[i] - box[i] * round((b[i] - xyz[i]) / box[i]) FOR i IN [1, 2, 3] IF xyz IS NOT NULL] AS v
    FROM typed LEFT JOIN atom_points USING (target, hit, frame, bonded_to)
)
SELECT DISTINCT target, hit, frame, ligand, residue, interaction
FROM seen
WHERE min_angle IS NULL
   OR list_dot_product(u, v) / nullif(sqrt(list_dot_product(u, u) * list_dot_product(v, v)), 0)
      <= cos(radians(min_angle))
