-- uses: decomp_top_residues occupancy_chart_series
WITH by_energy AS (
    SELECT target, hit, residue, min(residue_rank) AS energy_rank, arg_min(energy, residue_rank) AS energy
    FROM decomp_top_residues SEMI JOIN occupancy_chart_series USING (target, hit) GROUP BY ALL
), by_contact AS (
    SELECT target, hit, residue, residue_rank AS occupancy_rank, sum(occupancy) AS total_occupancy
    FROM occupancy_chart_series SEMI JOIN decomp_top_residues USING (target, hit) GROUP BY ALL
)
SELECT *, CASE WHEN energy_rank IS NULL THEN 'occupancy' WHEN occupancy_rank IS NULL THEN 'energy' ELSE 'both' END
              AS evidence
FROM by_energy FULL JOIN by_contact USING (target, hit, residue)
