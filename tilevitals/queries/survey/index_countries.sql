SELECT row_id, country, nullif(regexp_extract(dhsid, '^[A-Za-z]+'), '') AS prefix, year,
       (ascii(country[1])::VARCHAR || ascii(country[2])::VARCHAR)::BIGINT AS country_code,
       if(country IS NULL, NULL, dense_rank() OVER (ORDER BY country NULLS LAST) - 1)::INT AS country_index
FROM $_keyed_survey
