-- The length of every unbroken run of every bond.
-- uses: hbond_pairs
SELECT target, hit, donor_atom, acceptor_atom, island, count(*) AS length_frames
FROM (
    SELECT *, frame - row_number() OVER (PARTITION BY target, hit, donor_atom, acceptor_atom ORDER BY frame) AS island
    FROM hbond_pairs
)
GROUP BY ALL
