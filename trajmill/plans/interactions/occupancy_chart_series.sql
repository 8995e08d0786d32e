-- uses: renumbered_counts
WITH ranked AS (
    SELECT target, hit, residue,
           row_number() OVER (PARTITION BY target, hit ORDER BY sum(n) DESC, residue)::INT AS residue_rank
    FROM renumbered_counts GROUP BY target, hit, residue HAVING 100 * sum(n) > 15 * max(n_frames)
)
SELECT target, hit, residue, interaction, residue_rank, n / n_frames AS occupancy,
       (sum(n) OVER (PARTITION BY target, hit, residue ORDER BY interaction) - n) / n_frames AS bar_start,
       CASE interaction WHEN 'VdWContact' THEN '#4E79A7' WHEN 'Hydrophobic' THEN '#59A14F'
            WHEN 'HBAcceptor' THEN '#E15759' WHEN 'HBDonor' THEN '#F28E2B' ELSE '#BAB0AC' END AS colour
FROM renumbered_counts JOIN ranked USING (target, hit, residue)
WHERE residue_rank <= 10
