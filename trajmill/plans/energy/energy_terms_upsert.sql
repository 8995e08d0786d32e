SELECT * FROM energy_terms
WHERE isfinite(energy) AND component IN ('complex', 'receptor', 'ligand')
QUALIFY row_number() OVER (PARTITION BY target, hit, frame, component, term ORDER BY computed_at DESC) = 1
