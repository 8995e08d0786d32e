-- Each occupied bin paired with itself and with its occupied edge-sharing neighbours.
-- uses: free_energy_grid
WITH occupied AS (
    SELECT * FROM free_energy_grid WHERE n_points > 0
), steps AS (
    SELECT target, hit, bin_x, bin_y,
           bin_x + unnest([0, 1, -1, 0, 0]) AS next_x, bin_y + unnest([0, 0, 0, 1, -1]) AS next_y
    FROM occupied
)
SELECT s.*, o.n_points AS next_points, o.g AS next_g
FROM steps s JOIN occupied o ON o.target = s.target AND o.hit = s.hit AND o.bin_x = next_x AND o.bin_y = next_y
