SELECT row_id, dhsid, urban_rura,
       if(isnan(latnum), NULL, latnum) AS latnum, if(isnan(longnum), NULL, longnum) AS longnum, under5_mortality_rate
FROM survey_clusters
WHERE under5_mortality_rate > 35 AND NOT isnan(under5_mortality_rate)
