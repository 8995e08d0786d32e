-- uses: hbond_pairs
WITH origins AS (
    SELECT target, hit, donor_atom, acceptor_atom, lag_frames, frame + lag_frames AS frame
    FROM (SELECT *, 1::BIGINT << unnest(range(40)) AS lag_frames FROM hbond_pairs)
)
SELECT target, hit, lag_frames, count(*) AS n_origins, count(angle) AS n_kept, count(angle) / count(*) AS correlation
FROM origins
JOIN sound_frames USING (target, hit, frame)
LEFT JOIN hbond_pairs USING (target, hit, frame, donor_atom, acceptor_atom)
GROUP BY ALL
