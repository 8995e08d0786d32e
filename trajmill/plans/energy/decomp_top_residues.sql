-- uses: decomp_residue_energies
SELECT target, hit, row_number() OVER (PARTITION BY target, hit ORDER BY energy, line_no)::INT AS residue_rank,
       raw_residue, residue, energy, std_error
FROM decomp_residue_energies
QUALIFY residue_rank <= 6
