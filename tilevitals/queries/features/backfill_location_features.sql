SELECT dhsid, 'existing' AS origin, features FROM $_first_features
UNION ALL
SELECT dhsid, 'added', features
FROM $key_feature_exports JOIN $ingest_feature_csv USING (path, line_no)
WHERE same_place
