SELECT dhsid, row_number() OVER (ORDER BY latnum NULLS LAST, longnum NULLS LAST, dhsid) - 1 AS position,
       latnum, longnum, mean_bmi
FROM (
    SELECT dhsid, if(isnan(latnum), NULL, latnum) AS latnum, if(isnan(longnum), NULL, longnum) AS longnum,
           if(isnan(mean_bmi), NULL, mean_bmi) AS mean_bmi
    FROM $_current_survey ANTI JOIN location_features USING (dhsid)
)
