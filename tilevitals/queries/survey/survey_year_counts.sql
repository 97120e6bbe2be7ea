SELECT *, n_measured > 0 AND row_number() OVER (PARTITION BY country ORDER BY n_measured DESC, year) = 1 AS is_busiest
FROM (
    SELECT country, year, count(*) AS n_rows, count(DISTINCT dhsid) AS n_clusters,
           count(*) FILTER (NOT isnan(mean_bmi)) AS n_measured
    FROM $_keyed_survey
    WHERE country IS NOT NULL AND year IS NOT NULL
    GROUP BY country, year
)
