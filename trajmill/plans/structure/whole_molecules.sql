-- uses: sound_positions
WITH axes AS (
    SELECT target, hit, frame, mol_id, atom_id,
           unnest([1, 2, 3]) AS axis, unnest([x, y, z]) AS v, unnest([lx, ly, lz]) AS edge
    FROM sound_positions
), jumps AS (
    SELECT *, floor((v - lag(v, 1, v) OVER chain) / edge + 0.5) AS jump FROM axes
    WINDOW chain AS (PARTITION BY target, hit, frame, mol_id, axis ORDER BY atom_id)
), joined_up AS (
    SELECT *, v - edge * sum(jump) OVER (PARTITION BY target, hit, frame, mol_id, axis ORDER BY atom_id) AS u FROM jumps
), centred AS (
    SELECT *, u - edge * floor(avg(u) OVER (PARTITION BY target, hit, frame, mol_id, axis) / edge) AS w FROM joined_up
)
SELECT target, hit, frame, atom_id,
       min(w) FILTER (axis = 1) AS x, min(w) FILTER (axis = 2) AS y, min(w) FILTER (axis = 3) AS z
FROM centred GROUP BY target, hit, frame, atom_id
