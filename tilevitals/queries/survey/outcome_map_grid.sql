SELECT floor(lon / 0.5)::INT AS cell_x, floor(lat / 0.5)::INT AS cell_y, count(*) AS n,
       avg(under5_mortality_rate) AS mean_mortality, avg(bmi_capped) AS mean_bmi_capped
FROM $outcome_map_points
WHERE abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY ALL
