-- Per system and resumable analysis, the time of its marker file and whether its result folder exists.
-- uses: system_discovery
SELECT target, hit, job,
       (SELECT max(modified_at) FROM file_listing
        WHERE NOT is_dir AND path = concat_ws('/', folder, target, hit, marker)) AS result_at,
       concat_ws('/', folder, target, hit) IN (SELECT path FROM file_listing WHERE is_dir) AS attempted
FROM system_discovery, (VALUES
    ('binding_energy', 'MMPBSACal', 'FINAL_RESULTS_MMPBSA.dat'),
    ('hbonds', 'HBonds', 'total_hbonds.xvg'),
    ('landscape', 'FEL', 'pc12_gibbs.png')) AS v(job, folder, marker)
