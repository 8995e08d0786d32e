-- uses: counted_cells
SELECT target, hit, residue, count(DISTINCT frame) AS n_present, n_frames, n_present / n_frames AS occupancy,
       max(frame) AS last_frame
FROM counted_cells GROUP BY target, hit, residue, n_frames
