WITH images AS (
    SELECT file_name, split_part(file_name, '.', 1) AS dhsid, embedding::DOUBLE[] AS vector,
           (SELECT list_sort(list(DISTINCT country)) FROM $_keyed_survey WHERE country IS NOT NULL) AS countries
    FROM image_embeddings
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
)
SELECT file_name, dhsid,
       CASE WHEN list_contains(countries, left(dhsid, 2))
            THEN vector || [(country = left(dhsid, 2))::DOUBLE FOR country IN countries] END AS with_country,
       CASE WHEN complete THEN vector || features END AS with_location
FROM images LEFT JOIN $_first_features USING (dhsid)
