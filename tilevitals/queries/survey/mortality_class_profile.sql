WITH busiest AS (
    SELECT country, dhsyear
    FROM $_keyed_survey
    WHERE country IS NOT NULL AND dhsyear IS NOT NULL
    GROUP BY country, dhsyear
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, dhsyear) = 1
)
SELECT country, mortality_class, dhsyear, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM $_keyed_survey JOIN busiest USING (country, dhsyear)
WHERE mortality_class IS NOT NULL
GROUP BY country, mortality_class, dhsyear
