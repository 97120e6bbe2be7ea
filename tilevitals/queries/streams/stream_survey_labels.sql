SELECT dhsid, row_id, if(isnan(mean_bmi), NULL, mean_bmi) AS mean_bmi, bmi_class AS label, n_versions
FROM $_current_survey JOIN (SELECT dhsid, count(*) AS n_versions FROM survey_clusters GROUP BY dhsid) USING (dhsid)
