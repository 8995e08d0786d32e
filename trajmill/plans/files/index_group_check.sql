-- uses: index_groups_read amino_acids
WITH atoms AS (
    SELECT *, unnest([1, 3, 4, 13, 20]) AS group_no, resname IN (FROM amino_acids) AS is_protein FROM topology_atoms
), verdicts AS (
    SELECT target, hit, group_no, atom_id,
           CASE group_no WHEN 1 THEN is_protein WHEN 3 THEN is_protein AND atom_name = 'CA'
                WHEN 4 THEN is_protein AND atom_name IN ('N', 'CA', 'C') WHEN 13 THEN resname = 'MOL'
                ELSE is_protein OR resname = 'MOL' END AS is_expected
    FROM atoms
), lists AS (
    SELECT target, hit, group_no, coalesce(expected, []) AS expected, coalesce(members, []) AS members
    FROM (SELECT target, hit, group_no, list(atom_id) FILTER (is_expected) AS expected FROM verdicts GROUP BY ALL)
    LEFT JOIN (SELECT target, hit, group_no, list(atom_id) AS members FROM index_groups_read GROUP BY ALL)
        USING (target, hit, group_no)
)
SELECT target, hit, group_no, len(members) AS n_members,
       len(expected) - len(list_intersect(expected, members)) AS n_missing,
       len(members) - len(list_intersect(expected, members)) AS n_extra,
       n_members > 0 AND n_missing = 0 AND n_extra = 0 AS is_valid
FROM lists
