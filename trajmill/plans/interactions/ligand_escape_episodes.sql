-- uses: ligand_protein_contacts
WITH complexes AS (
    SELECT target, hit FROM topology_atoms GROUP BY ALL
    HAVING bool_or(resname = 'MOL') AND bool_or(resname IN (FROM amino_acids))
), frames AS (
    SELECT *, count(is_bound) OVER (PARTITION BY target, hit ORDER BY frame) AS episode,
           max(frame) OVER (PARTITION BY target, hit) AS final_frame
    FROM sound_frames JOIN complexes USING (target, hit)
    LEFT JOIN (SELECT DISTINCT target, hit, frame, true AS is_bound FROM ligand_protein_contacts)
        USING (target, hit, frame)
)
SELECT target, hit, min(frame) AS first_frame, max(frame) AS last_frame, count(*) AS n_frames,
       arg_min(time_ps, frame) / 1000 AS start_ns, max(frame) < max(final_frame) AS rebinds
FROM frames WHERE is_bound IS NULL
GROUP BY target, hit, episode
