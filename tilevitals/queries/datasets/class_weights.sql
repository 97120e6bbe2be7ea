WITH counts AS (
    SELECT 'bmi' AS outcome, (mean_bmi > 19.9)::INT + (mean_bmi > 24.9)::INT AS label, count(*) AS n
    FROM survey_clusters WHERE NOT isnan(mean_bmi) GROUP BY ALL
    UNION ALL
    SELECT 'mortality', mortality_class, count(*) FROM $_keyed_survey WHERE mortality_class IS NOT NULL GROUP BY ALL
)
SELECT *, (count(*) OVER classes)::INT AS n_classes, 1 - n / sum(n) OVER classes AS complement_weight,
       sum(n) OVER classes / (n_classes * n) AS balanced_weight
FROM counts
WINDOW classes AS (PARTITION BY outcome)
