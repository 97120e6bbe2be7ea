SELECT row_id,
       round_even(if(isnan(latnum), NULL, latnum) * 1000, 0) / 1000 AS latnum,
       round_even(if(isnan(longnum), NULL, longnum) * 1000, 0) / 1000 AS longnum,
       dhsid
FROM survey_clusters
