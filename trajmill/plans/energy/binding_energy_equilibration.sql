-- uses: frame_totals
WITH tails AS (
    SELECT target, hit, frame, count(*) OVER whole AS n_frames, avg(delta) OVER whole AS whole_mean,
           count(*) OVER tail AS n_kept, avg(delta) OVER tail AS tail_mean,
           var_pop(delta) OVER tail / count(*) OVER tail AS squared_error
    FROM frame_totals
    WINDOW whole AS (PARTITION BY target, hit), tail AS (PARTITION BY target, hit ORDER BY frame DESC)
)
SELECT target, hit, frame AS first_frame, n_frames - n_kept AS n_discarded, n_kept, tail_mean AS mean_energy,
       tail_mean - whole_mean AS mean_shift
FROM tails WHERE 2 * n_kept > n_frames
QUALIFY row_number() OVER (PARTITION BY target, hit ORDER BY round(squared_error, 9), frame) = 1
