-- Listing rows of the files directly inside a two-level folder.
SELECT p[1] AS target, p[2] AS hit, p[3] AS name, size_bytes, modified_at
FROM (SELECT string_split(path, '/') AS p, * FROM file_listing WHERE NOT is_dir)
WHERE len(p) = 3
