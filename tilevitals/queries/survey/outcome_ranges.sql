WITH measurements AS (
    SELECT country,
           unnest(['mean_bmi', 'median_bmi', 'under5_mortality_rate', 'fully_vaccinated_children_rate']) AS outcome,
           unnest([mean_bmi, median_bmi, under5_mortality_rate, fully_vaccinated_children_rate]) AS stored,
           if(isnan(stored), NULL, stored) AS x
    FROM $_keyed_survey
), scoped AS (
    SELECT country AS scope, outcome, x FROM measurements WHERE country IS NOT NULL
    UNION ALL
    SELECT 'all', outcome, x FROM measurements
)
SELECT scope, outcome, count(x) AS n_present, count(*) - count(x) AS n_missing, min(x) AS min_value, max(x) AS max_value
FROM scoped
GROUP BY scope, outcome
