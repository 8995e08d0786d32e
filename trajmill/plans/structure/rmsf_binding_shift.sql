-- uses: xvg_series_read
WITH profile AS (
    SELECT target, hit, try_cast(x AS INT) AS residue_no, avg(y) AS rmsf FROM xvg_series_read
    WHERE file_name = 'rmsf_calpha.xvg' AND isfinite(y) AND x = floor(x) AND abs(x) < 1e9 GROUP BY ALL
), apo AS (
    SELECT target, residue_no, avg(rmsf) AS baseline, count(*) AS n
    FROM profile WHERE starts_with(hit, 'Apo') GROUP BY ALL
)
SELECT target, hit, residue_no, rmsf, baseline, coalesce(n, 0) AS n_baseline, rmsf - baseline AS rmsf_shift
FROM profile LEFT JOIN apo USING (target, residue_no)
WHERE starts_with(hit, 'Hit')
