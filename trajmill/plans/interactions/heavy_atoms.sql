-- The topology without hydrogens and massless sites. An untyped atom is judged by its mass.
SELECT * FROM topology_atoms
WHERE if(roles IS NULL, isfinite(mass) AND mass > 4.5, list_contains(roles, 'heavy'))
