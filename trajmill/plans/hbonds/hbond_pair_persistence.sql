-- uses: hbond_runs
WITH labels AS (
    SELECT target, hit, atom_id, resname || resid || ':' || atom_name FROM topology_atoms
), longest AS (
    SELECT target, hit, donor_atom, acceptor_atom, max(length_frames) AS longest_run FROM hbond_runs GROUP BY ALL
)
SELECT target, hit, donor_atom, acceptor_atom, donor_label, acceptor_label, count(*) AS n_present,
       count(*) / max(n_sound) AS occupancy, longest_run, avg(distance) AS mean_distance, avg(angle) AS mean_angle
FROM hbond_pairs
JOIN longest USING (target, hit, donor_atom, acceptor_atom)
JOIN labels AS d(target, hit, donor_atom, donor_label) USING (target, hit, donor_atom)
JOIN labels AS a(target, hit, acceptor_atom, acceptor_label) USING (target, hit, acceptor_atom)
JOIN (SELECT target, hit, count(*) AS n_sound FROM sound_frames GROUP BY ALL) USING (target, hit)
GROUP BY ALL
