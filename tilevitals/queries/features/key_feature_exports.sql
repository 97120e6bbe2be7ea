SELECT position, dhsid, mean_bmi, (mean_bmi > 19.9)::INT + (mean_bmi > 24.9)::INT AS label, path, line_no,
       CASE WHEN latnum + longnum + lat + lon IS NOT NULL
            THEN abs(latnum - lat) <= 0.001 AND abs(longnum - lon) <= 0.001 END AS same_place
FROM $clusters_missing_features
FULL JOIN (SELECT *, row_number() OVER (ORDER BY lat, lon, path, line_no) - 1 AS position FROM $ingest_feature_csv)
USING (position)
