WITH clusters AS (
    SELECT DISTINCT dhsid, country, year,
           dhsid IN (SELECT dhsid FROM $_tile_names) AS tile,
           dhsid IN (SELECT split_part(file_name, '.', 1) FROM image_files WHERE file_name LIKE '%.npy') AS image,
           dhsid IN (SELECT dhsid FROM location_features WHERE dhsid IS NOT NULL) AS features
    FROM $_cohort_rows
)
SELECT country, year, count(*) AS n_clusters,
       count(*) FILTER (tile) AS with_tile,
       count(*) FILTER (image) AS with_image,
       count(*) FILTER (features) AS with_features,
       count(*) FILTER (image AND features) AS with_both,
       count(*) FILTER (NOT (tile OR image OR features)) AS with_nothing
FROM clusters
GROUP BY country, year
