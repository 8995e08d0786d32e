-- Every atom of every sound frame once, with its topology columns and the frame's box.
-- uses: sound_frames
SELECT *
FROM (SELECT DISTINCT * FROM atom_positions)
JOIN topology_atoms USING (target, hit, atom_id)
JOIN sound_frames USING (target, hit, frame)
