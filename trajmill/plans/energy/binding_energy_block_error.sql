-- uses: frame_totals
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY target, hit ORDER BY frame) - 1 AS i FROM frame_totals
), blocks AS (
    SELECT target, hit, block_size, avg(delta) AS block_mean
    FROM (SELECT *, 1::BIGINT << unnest(range(32)) AS block_size FROM numbered)
    GROUP BY target, hit, block_size, i // block_size HAVING count(*) = block_size
)
SELECT target, hit, block_size, count(*) AS n_blocks, avg(block_mean) AS mean_energy,
       stddev_samp(block_mean) / sqrt(count(*)) AS std_error
FROM blocks GROUP BY ALL HAVING count(*) >= 2
