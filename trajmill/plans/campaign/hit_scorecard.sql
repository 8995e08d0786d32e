-- uses: system_discovery system_energies decomp_top_residues occupancy_chart_series xvg_series_read
WITH series AS (
    SELECT target, hit, avg(y) FILTER (file_name = 'total_hbonds.xvg') AS mean_hbonds,
           avg(y) FILTER (file_name = 'rmsf_calpha.xvg') AS mean_rmsf
    FROM xvg_series_read WHERE isfinite(x) AND isfinite(y) GROUP BY ALL
), strongest AS (
    SELECT target, hit, residue AS strongest_residue FROM decomp_top_residues WHERE residue_rank = 1
), contacts AS (
    SELECT DISTINCT target, hit, residue AS top_contact FROM occupancy_chart_series WHERE residue_rank = 1
)
SELECT target, hit, mean_energy AS binding_energy, strongest_residue, top_contact, mean_hbonds, mean_rmsf,
       (list_count([mean_energy, mean_hbonds, mean_rmsf]) + list_count([strongest_residue, top_contact]))::INT
           AS n_results
FROM system_discovery
LEFT JOIN system_energies USING (target, hit)
LEFT JOIN strongest USING (target, hit)
LEFT JOIN contacts USING (target, hit)
LEFT JOIN series USING (target, hit)
