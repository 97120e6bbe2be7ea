SELECT country, bmi_quintile, year, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM $build_cohort
GROUP BY country, bmi_quintile, year
