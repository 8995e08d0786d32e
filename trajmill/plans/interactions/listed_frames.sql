-- Each frame that has a header, once, with its system's number of frames.
SELECT *, count(*) OVER (PARTITION BY target, hit) AS n_frames
FROM (SELECT DISTINCT target, hit, frame FROM traj_frames)
