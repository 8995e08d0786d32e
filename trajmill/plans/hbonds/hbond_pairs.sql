-- uses: atom_points index_groups_read
WITH members AS (
    SELECT * FROM atom_points JOIN index_groups_read USING (target, hit, atom_id) WHERE group_no IN (1, 13)
), candidates AS (
    SELECT target, hit, frame, d.atom_id AS donor_atom, a.atom_id AS acceptor_atom, d.xyz AS origin,
           [a.xyz[i] - d.xyz[i] - d.box[i] * round((a.xyz[i] - d.xyz[i]) / d.box[i]) FOR i IN [1, 2, 3]] AS u
    FROM members d JOIN members a USING (target, hit, frame)
    WHERE d.group_no <> a.group_no AND d.atom_id <> a.atom_id
      AND list_contains(d.roles, 'donor') AND list_contains(a.roles, 'acceptor')
), with_hydrogens AS (
    SELECT c.*, [xyz[i] - origin[i] - box[i] * round((xyz[i] - origin[i]) / box[i]) FOR i IN [1, 2, 3]] AS v,
           sqrt(list_dot_product(u, u)) AS distance
    FROM candidates c JOIN atom_points h USING (target, hit, frame)
    WHERE h.bonded_to = donor_atom AND distance > 0 AND distance <= 0.35
)
SELECT target, hit, frame, donor_atom, acceptor_atom, distance,
       min(degrees(acos(list_cosine_similarity(u, v)))) AS angle
FROM with_hydrogens WHERE list_dot_product(v, v) > 0
GROUP BY ALL HAVING angle <= 30
