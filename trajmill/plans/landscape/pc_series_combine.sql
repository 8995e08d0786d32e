-- uses: xvg_series_read
WITH points AS (
    SELECT * FROM xvg_series_read WHERE isfinite(x) AND isfinite(y)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY target, hit, file_name, x)
)
SELECT target, hit, x AS time_ps, a.y AS pc1, b.y AS pc2
FROM points a JOIN points b USING (target, hit, x)
WHERE a.file_name = 'pc1.xvg' AND b.file_name = 'pc2.xvg'
