-- uses: counted_cells frame_totals
WITH modes AS (
    SELECT target, hit, frame, string_agg(DISTINCT residue, ',' ORDER BY residue) AS residues
    FROM counted_cells GROUP BY ALL
)
SELECT target, hit, coalesce(residues, '') AS binding_mode, count(*) AS n_frames,
       count(*) / max(listed_frames.n_frames) AS frame_share, min(frame) AS first_frame,
       count(delta) AS n_scored, avg(delta) AS mean_energy
FROM listed_frames
JOIN (SELECT DISTINCT target, hit FROM counted_cells) USING (target, hit)
LEFT JOIN modes USING (target, hit, frame)
LEFT JOIN frame_totals USING (target, hit, frame)
GROUP BY ALL
