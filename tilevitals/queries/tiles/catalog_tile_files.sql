WITH cohort AS $_cohort_rows
SELECT *, folder IN (SELECT country || year || '_' || year FROM cohort) AS cohort_folder,
       dhsid IN (SELECT dhsid FROM cohort) AS cohort_key
FROM $_tile_names
