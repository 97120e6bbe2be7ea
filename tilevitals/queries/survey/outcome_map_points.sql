SELECT row_id, dhsid, longnum AS lon, latnum AS lat,
       if(isnan(under5_mortality_rate), NULL, under5_mortality_rate) AS under5_mortality_rate,
       CASE WHEN NOT isnan(mean_bmi) THEN least(mean_bmi, 35) END AS bmi_capped
FROM survey_clusters
WHERE isfinite(latnum) AND isfinite(longnum)
