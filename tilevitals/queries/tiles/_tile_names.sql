-- Each tile file's folder and the cluster key in its name.
SELECT path, coalesce(parts[-2], '') AS folder,
       left(parts[-1], 6) || lpad(number, greatest(8, length(number))::INT, '0') AS dhsid,
       octet_length(content) AS size_bytes
FROM (
    SELECT *, string_split(path, '/') AS parts, string_split(string_split(parts[-1], '_')[-1], '.')[1] AS number
    FROM tile_files
)
