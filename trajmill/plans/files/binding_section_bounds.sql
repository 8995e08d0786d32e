-- The lines at which each file's DELTAS block and its first total section start.
-- uses: decomposition_lines
SELECT target, hit, block_line,
       min(line_no) FILTER (line = 'Total Energy Decomposition:' AND line_no > block_line) AS title_line
FROM decomposition_lines
JOIN (SELECT target, hit, min(line_no) AS block_line FROM decomposition_lines WHERE line = 'DELTAS:' GROUP BY ALL)
    USING (target, hit)
GROUP BY ALL
