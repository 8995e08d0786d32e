-- uses: counted_cells
WITH features AS (
    SELECT target, hit, residue, interaction, n_frames, list(DISTINCT frame) AS frames, len(frames) / n_frames AS p
    FROM counted_cells GROUP BY target, hit, residue, interaction, n_frames
    HAVING 100 * count(DISTINCT frame) > 15 * n_frames
)
SELECT target, hit, a.residue AS residue_a, a.interaction AS interaction_a,
       b.residue AS residue_b, b.interaction AS interaction_b, len(list_intersect(a.frames, b.frames)) AS n_both,
       (n_both / n_frames - a.p * b.p) / nullif(sqrt(a.p * (1 - a.p) * b.p * (1 - b.p)), 0) AS correlation
FROM features a JOIN features b USING (target, hit, n_frames)
WHERE (a.residue, a.interaction) < (b.residue, b.interaction)
