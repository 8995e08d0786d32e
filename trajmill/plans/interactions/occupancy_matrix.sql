-- uses: renumbered_counts
SELECT target, hit, residue,
       sum(if(interaction = 'HBAcceptor', n, 0) / n_frames) AS hb_acceptor,
       sum(if(interaction = 'HBDonor', n, 0) / n_frames) AS hb_donor,
       sum(if(interaction = 'Hydrophobic', n, 0) / n_frames) AS hydrophobic,
       sum(if(interaction = 'VdWContact', n, 0) / n_frames) AS vdw_contact,
       sum(if(interaction IN ('HBAcceptor', 'HBDonor', 'Hydrophobic', 'VdWContact'), 0, n) / n_frames) AS other_types,
       sum(n / n_frames) AS total
FROM renumbered_counts GROUP BY ALL
