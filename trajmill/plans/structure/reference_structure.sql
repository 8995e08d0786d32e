-- uses: whole_molecules index_groups_read
WITH time_zero AS (
    SELECT * FROM sound_frames QUALIFY row_number() OVER (PARTITION BY target, hit ORDER BY abs(time_ps), frame) = 1
)
SELECT target, hit, atom_id, frame, time_ps / 1000 AS time_ns, x, y, z
FROM whole_molecules JOIN time_zero USING (target, hit, frame) JOIN index_groups_read USING (target, hit, atom_id)
WHERE group_no = 20
