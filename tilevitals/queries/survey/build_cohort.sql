-- A value exceeds the k/5 quantile exactly if more than (n - 1) * k / 5 values are smaller.
SELECT row_id, dhsid, country, year, mean_bmi,
       len([k FOR k IN [1, 2, 3, 4] IF 5 * smaller > (n - 1) * k])::INT AS bmi_quintile
FROM (SELECT *, rank() OVER (ORDER BY mean_bmi) - 1 AS smaller, count(*) OVER () AS n FROM $_cohort_rows)
