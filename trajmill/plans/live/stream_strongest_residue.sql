-- uses: decomp_top_residues
SELECT target, hit, modified_at, residue AS strongest_residue, energy, std_error
FROM decomp_top_residues
JOIN (SELECT target, hit, max(modified_at) AS modified_at FROM decomp_files GROUP BY ALL) USING (target, hit)
WHERE residue_rank = 1
