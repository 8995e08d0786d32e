-- uses: topology_lines
SELECT target, hit, line_no,
       CASE WHEN changed THEN regexp_replace(original, '[[:space:]]+4[[:space:]]*$', '    4   180.00   4.60240   2')
            ELSE original END AS line,
       changed
FROM topology_lines
