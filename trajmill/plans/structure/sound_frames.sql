-- The headers of the frames that analyses may use.
-- uses: trajectory_ingest
SELECT DISTINCT target, hit, frame, time_ps, lx, ly, lz
FROM traj_frames JOIN trajectory_ingest USING (target, hit, frame)
WHERE status = 'sound'
