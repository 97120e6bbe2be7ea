SELECT run, floor(longnum / 0.5)::INT AS cell_x, floor(latnum / 0.5)::INT AS cell_y, count(*) AS n,
       avg(estimate) AS mean_estimate, avg(target) AS mean_target, avg((estimate - target) ^ 2) AS mse
FROM (SELECT * FROM $_estimated QUALIFY eval_no = max(eval_no) OVER (PARTITION BY run))
JOIN $_current_survey USING (dhsid)
WHERE isfinite(latnum) AND isfinite(longnum) AND abs(latnum) <= 90 AND abs(longnum) <= 180
GROUP BY ALL
