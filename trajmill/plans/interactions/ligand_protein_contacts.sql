-- uses: ligand_protein_distances
SELECT * FROM ligand_protein_distances WHERE distance <= 0.45
