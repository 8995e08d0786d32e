-- The finite points of the stored hydrogen-bond count series.
-- uses: xvg_series_read
SELECT target, hit, line_no, x, y
FROM xvg_series_read WHERE file_name = 'total_hbonds.xvg' AND isfinite(x) AND isfinite(y)
