SELECT setting AS urban_rura, bin::INT AS bin, 4 * bin::DOUBLE AS bin_low, count(row_id) AS n
FROM (SELECT setting, unnest(range(10)) AS bin FROM (SELECT unnest(['R', 'U']) AS setting))
LEFT JOIN survey_clusters
       ON urban_rura = setting
      AND isfinite(under5_mortality_rate)
      AND under5_mortality_rate >= 4 * bin
      AND (under5_mortality_rate < 4 * bin + 4 OR bin = 9 AND under5_mortality_rate = 40)
GROUP BY ALL
