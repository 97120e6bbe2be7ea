SELECT file_name, dhsid, CASE WHEN row_id IS NULL THEN 'missing' WHEN complete THEN 'ok' ELSE 'broken' END AS status,
       row_id AS feature_row_id, CASE WHEN complete THEN features END AS features
FROM (SELECT file_name, split_part(file_name, '.', 1) AS dhsid FROM image_files WHERE file_name LIKE '%.npy')
LEFT JOIN $_first_features USING (dhsid)
