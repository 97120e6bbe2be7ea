WITH pairs AS (
    SELECT fully_vaccinated_children_rate AS x, under5_mortality_rate AS y
    FROM survey_clusters
    WHERE isfinite(x) AND isfinite(y) AND x <> 0 AND y <> 0
), bounded AS (
    SELECT *, min(x) OVER () AS x0, max(x) OVER () AS x1, min(y) OVER () AS y0, max(y) OVER () AS y1 FROM pairs
), binned AS (
    SELECT if(x0 = x1, 10, least(floor(((x - x0) * 20) / (x1 - x0)), 19))::INT AS across,
           if(y0 = y1, 10, least(floor(((y - y0) * 20) / (y1 - y0)), 19))::INT AS up
    FROM bounded
)
SELECT coalesce(across, -1) AS vaccination_bin, coalesce(up, -1) AS mortality_bin, count(*) AS n
FROM binned
GROUP BY GROUPING SETS ((across, up), (across), (up))
