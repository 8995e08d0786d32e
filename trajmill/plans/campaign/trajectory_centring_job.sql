-- uses: whole_molecules system_discovery amino_acids
WITH axes AS (
    SELECT target, hit, frame, mol_id, atom_id, resname IN (FROM amino_acids) AS is_protein,
           unnest([1, 2, 3]) AS axis, unnest([x, y, z]) AS v, unnest([lx, ly, lz]) AS edge
    FROM whole_molecules JOIN system_discovery USING (target, hit)
    JOIN topology_atoms USING (target, hit, atom_id) JOIN sound_frames USING (target, hit, frame)
), molecules AS (
    SELECT target, hit, frame, axis, edge, mol_id, avg(v) AS middle, min(atom_id) FILTER (is_protein) AS first_protein,
           count(*) FILTER (is_protein) AS n_protein, sum(v) FILTER (is_protein) AS protein_sum
    FROM axes GROUP BY ALL
), gathered AS (
    SELECT *, -edge * floor((middle - arg_min(middle, first_protein) OVER line) / edge + 0.5) AS jump FROM molecules
    WINDOW line AS (PARTITION BY target, hit, frame, axis)
), shifted AS (
    SELECT *, edge / 2 - sum(protein_sum + n_protein * jump) OVER line / sum(n_protein) OVER line AS shift FROM gathered
    WINDOW line AS (PARTITION BY target, hit, frame, axis)
), moved AS (
    SELECT *, v + shift + if(n_protein > 0, jump, -edge * floor((middle + shift) / edge)) AS w
    FROM axes JOIN shifted USING (target, hit, frame, axis, edge, mol_id) WHERE shift IS NOT NULL
)
SELECT target, hit, frame, atom_id,
       min(w) FILTER (axis = 1) AS x, min(w) FILTER (axis = 2) AS y, min(w) FILTER (axis = 3) AS z
FROM moved GROUP BY target, hit, frame, atom_id
