-- Each cluster's last survey row, with its BMI class.
SELECT *,
       if(isnan(mean_bmi), NULL, (mean_bmi > 19.9)::INT + (mean_bmi > 24.9)::INT) AS bmi_class
FROM survey_clusters
WHERE dhsid IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY dhsid)
