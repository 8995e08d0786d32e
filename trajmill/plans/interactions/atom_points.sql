-- Sound positions with coordinates and box as lists, and the atom's residue label.
-- uses: sound_positions
SELECT target, hit, frame, atom_id, bonded_to, roles, [x, y, z] AS xyz, [lx, ly, lz] AS box,
       resname || resid || coalesce('.' || nullif(chain, ''), '') AS label
FROM sound_positions
