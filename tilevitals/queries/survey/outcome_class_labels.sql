WITH clusters AS (
    SELECT dhsid, bmi_class, mortality_class,
           if(isnan(mean_bmi), NULL, mean_bmi) AS bmi,
           if(isnan(under5_mortality_rate), NULL, under5_mortality_rate) AS mortality
    FROM $_current_survey JOIN (SELECT row_id, mortality_class FROM $_keyed_survey) USING (row_id)
), ranked AS (
    SELECT *,
           rank() OVER (ORDER BY bmi NULLS LAST) - 1 AS lighter, count(bmi) OVER () AS n_bmi,
           rank() OVER (ORDER BY mortality NULLS LAST) - 1 AS safer, count(mortality) OVER () AS n_mortality
    FROM clusters
)
SELECT dhsid, bmi_class, mortality_class,
       if(bmi IS NULL, NULL, len([k FOR k IN [1, 2, 3, 4] IF 5 * lighter > (n_bmi - 1) * k]))::INT AS bmi_quintile,
       if(mortality IS NULL, NULL, len([k FOR k IN [1, 2, 3, 4] IF 5 * safer > (n_mortality - 1) * k]))::INT
           AS mortality_quintile
FROM ranked
