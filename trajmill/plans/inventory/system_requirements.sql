-- Each file that an analysis needs, per system, with the times at which it was seen.
-- uses: system_discovery system_files
WITH needs AS (
    SELECT job, unnest(patterns) AS pattern FROM (VALUES
        ('binding_energy', ['index.ndx', 'md.tpr', 'md_fit.xtc', 'topol.top']),
        ('hbonds', ['index.ndx', 'md.tpr', 'md_fit.xtc']),
        ('landscape', ['index.ndx', 'md.tpr', 'md.xtc']),
        ('occupancy', ['frame*.pdb', 'md.tpr', 'md_center.xtc']),
        ('rmsf', ['md.tpr', 'md_fit.xtc'])) AS v(job, patterns)
)
SELECT s.target, s.hit, job, pattern, min(name) AS first_name, min(modified_at) AS first_at, max(modified_at) AS last_at
FROM (SELECT * FROM system_discovery, needs) s
LEFT JOIN system_files f ON f.target = s.target AND f.hit = s.hit AND f.name GLOB s.pattern
GROUP BY ALL
