-- The distinct fingerprint cells of listed frames.
-- uses: listed_frames
SELECT DISTINCT * FROM fingerprint_cells JOIN listed_frames USING (target, hit, frame)
