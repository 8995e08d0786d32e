WITH counts AS (
    SELECT target, hit, frame, count(mol_id) FILTER (isfinite(x) AND isfinite(y) AND isfinite(z)) AS n_good,
           count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM atom_positions) LEFT JOIN topology_atoms USING (target, hit, atom_id)
    GROUP BY ALL
)
SELECT target, hit, frame,
       CASE WHEN n_atoms IS NULL THEN 'no_topology'
            WHEN time_ps IS NULL THEN 'no_header'
            WHEN (isfinite(time_ps) AND isfinite(lx) AND isfinite(ly) AND isfinite(lz)
                  AND lx > 0 AND ly > 0 AND lz > 0) IS NOT TRUE THEN 'bad_header'
            WHEN n_good < n_atoms THEN 'incomplete'
            ELSE 'sound' END AS status,
       n_good, n_rows - n_good AS n_rejected
FROM counts
LEFT JOIN (SELECT target, hit, count(*) AS n_atoms FROM topology_atoms GROUP BY ALL) USING (target, hit)
LEFT JOIN (SELECT DISTINCT * FROM traj_frames) USING (target, hit, frame)
