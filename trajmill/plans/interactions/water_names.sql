-- Residue names that force fields give to water.
SELECT unnest(['SOL', 'WAT', 'HOH', 'TIP3']) AS resname
