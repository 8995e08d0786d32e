-- The total binding energy of each complete frame.
-- uses: energy_frame_deltas
SELECT target, hit, frame, delta FROM energy_frame_deltas WHERE term = 'TOTAL'
