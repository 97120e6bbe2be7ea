-- The measured rows of each country's best-covered year.
WITH measured AS (
    SELECT *, count(*) OVER (PARTITION BY country, year) AS size
    FROM $_keyed_survey
    WHERE NOT isnan(mean_bmi) AND country IS NOT NULL AND year IS NOT NULL
)
SELECT row_id, dhsid, country, year, mean_bmi
FROM measured
QUALIFY rank() OVER (PARTITION BY country ORDER BY size DESC, year) = 1
