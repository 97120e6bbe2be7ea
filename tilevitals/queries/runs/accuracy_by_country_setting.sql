SELECT run, left(dhsid, 2) AS country, if(urban_rura IN ('U', 'R'), urban_rura, 'unknown') AS setting, eval_no,
       count(*) AS n, avg((prediction = label)::INT) AS accuracy
FROM (SELECT * FROM $_classified QUALIFY eval_no = max(eval_no) OVER (PARTITION BY run))
JOIN $_current_survey USING (dhsid)
GROUP BY ALL
