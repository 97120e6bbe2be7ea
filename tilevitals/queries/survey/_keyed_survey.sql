-- The survey with the country and year of each key, and the class of its child mortality.
SELECT *,
       nullif(regexp_extract(dhsid, '^[A-Za-z]{2}'), '') AS country,
       nullif(regexp_extract(dhsid, '[0-9]{4}'), '') AS year,
       if(isnan(under5_mortality_rate), NULL, (under5_mortality_rate > 16.6)::INT + (under5_mortality_rate > 33.2)::INT)
           AS mortality_class
FROM survey_clusters
