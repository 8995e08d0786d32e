-- uses: xvg_series_read
SELECT target, hit, file_name[6:-5] AS selection, line_no, x AS residue_no, y AS rmsf
FROM xvg_series_read
WHERE file_name IN ('rmsf_protein.xvg', 'rmsf_calpha.xvg', 'rmsf_backbone.xvg')
  AND target IN (SELECT target FROM campaign_targets) AND starts_with(hit, 'Hit')
