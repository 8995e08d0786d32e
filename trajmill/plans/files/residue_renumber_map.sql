-- uses: pdb_residue_sequence amino_acids
WITH topology AS (
    SELECT target, hit, resname, resid, row_number() OVER (PARTITION BY target, hit ORDER BY min(atom_id)) AS ordinal
    FROM topology_atoms WHERE resname IN (FROM amino_acids) GROUP BY target, hit, mol_id, resid, resname
)
SELECT target, hit, t.resname || t.resid AS topology_label, s.resname || s.resid AS structure_label, s.ordinal,
       t.resname = s.resname AS same_name
FROM topology t JOIN pdb_residue_sequence s USING (target, hit, ordinal)
QUALIFY s.ordinal = max(s.ordinal) OVER (PARTITION BY target, hit, topology_label)
