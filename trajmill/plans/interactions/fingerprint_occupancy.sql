-- uses: counted_cells
SELECT target, hit, ligand, residue, interaction, count(*) AS n_present, n_frames, count(*) / n_frames AS occupancy
FROM counted_cells
GROUP BY target, hit, ligand, residue, interaction, n_frames
