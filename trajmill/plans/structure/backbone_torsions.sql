-- Each torsion as the angle between its outer bonds once these are projected along the middle one.
-- uses: atom_points
WITH residues AS (
    SELECT target, hit, frame, mol_id, resid, resname, box, min(atom_id) AS first_atom,
           arg_min(xyz, atom_id) FILTER (atom_name = 'N') AS n, arg_min(xyz, atom_id) FILTER (atom_name = 'CA') AS ca,
           arg_min(xyz, atom_id) FILTER (atom_name = 'C') AS c
    FROM atom_points JOIN topology_atoms USING (target, hit, atom_id)
    WHERE atom_name IN ('N', 'CA', 'C')
    GROUP BY ALL HAVING count(DISTINCT atom_name) = 3
), paths AS (
    SELECT *, [if(lag(resid) OVER chain = resid - 1, lag(c) OVER chain, NULL), n, ca, c,
               if(lead(resid) OVER chain = resid + 1, lead(n) OVER chain, NULL)] AS p
    FROM residues WINDOW chain AS (PARTITION BY target, hit, frame, mol_id ORDER BY first_atom)
), bonds AS MATERIALIZED (
    SELECT *, [[coalesce(p[k + 1][i] - p[k][i] - box[i] * round((p[k + 1][i] - p[k][i]) / box[i]), 0)
                FOR i IN [1, 2, 3]] FOR k IN [1, 2, 3, 4]] AS b
    FROM paths
), triples AS (
    SELECT *, 'phi' AS kind, b[1] AS u, b[2] AS v, b[3] AS w FROM bonds
    UNION ALL SELECT *, 'psi', b[2], b[3], b[4] FROM bonds
), parts AS (
    SELECT *,
           list_dot_product(u, v) * list_dot_product(v, w) / list_dot_product(v, v) - list_dot_product(u, w) AS along,
           (u[1] * (v[2] * w[3] - v[3] * w[2]) + u[2] * (v[3] * w[1] - v[1] * w[3])
            + u[3] * (v[1] * w[2] - v[2] * w[1])) / sqrt(list_dot_product(v, v)) AS across
    FROM triples WHERE list_dot_product(v, v) > 0
), means AS (
    SELECT target, hit, mol_id, resid, resname, kind, avg(across / sqrt(along ^ 2 + across ^ 2)) AS sine,
           avg(along / sqrt(along ^ 2 + across ^ 2)) AS cosine
    FROM parts WHERE along <> 0 OR across <> 0 GROUP BY ALL
)
SELECT target, hit, mol_id, resid, resname, n_frames,
       min(degrees(atan2(sine, cosine))) FILTER (kind = 'phi') AS mean_phi,
       min(sqrt(sine ^ 2 + cosine ^ 2)) FILTER (kind = 'phi') AS phi_order,
       min(degrees(atan2(sine, cosine))) FILTER (kind = 'psi') AS mean_psi,
       min(sqrt(sine ^ 2 + cosine ^ 2)) FILTER (kind = 'psi') AS psi_order
FROM (SELECT target, hit, mol_id, resid, resname, count(*) AS n_frames FROM residues GROUP BY ALL)
LEFT JOIN means USING (target, hit, mol_id, resid, resname)
GROUP BY ALL
