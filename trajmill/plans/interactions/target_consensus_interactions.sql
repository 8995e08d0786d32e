-- uses: renumbered_counts
SELECT target, residue, interaction, n_hits, count(*) FILTER (100 * n > 15 * n_frames) AS n_above,
       n_above / n_hits AS hit_share, sum(n / n_frames) / n_hits AS mean_occupancy
FROM renumbered_counts
JOIN (SELECT target, count(DISTINCT hit) AS n_hits FROM renumbered_counts GROUP BY ALL) USING (target)
GROUP BY target, residue, interaction, n_hits
