SELECT target, to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_frames, count(DISTINCT hit) AS n_systems,
       count(*) FILTER ((isfinite(lx) AND isfinite(ly) AND isfinite(lz) AND lx > 0 AND ly > 0 AND lz > 0) IS NOT TRUE)
           AS n_bad_box
FROM (SELECT DISTINCT * FROM traj_frames)
GROUP BY ALL
