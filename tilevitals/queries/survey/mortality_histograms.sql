WITH rates AS (
    SELECT under5_mortality_rate AS x FROM survey_clusters WHERE isfinite(under5_mortality_rate)
), layouts AS (
    SELECT 'data_range' AS layout, 20 AS bins,
           coalesce(min(x) - if(min(x) = max(x), 0.5, 0), 0) AS low,
           coalesce(max(x) + if(min(x) = max(x), 0.5, 0), 1) AS high
    FROM rates
    UNION ALL
    SELECT 'fixed_range', 30, 0, 50
), bars AS (
    SELECT layout, bin::INT AS bin, low + bin * (high - low) / bins AS bin_low, count(x) AS n
    FROM (SELECT *, unnest(range(bins)) AS bin FROM layouts)
    LEFT JOIN rates ON x BETWEEN low AND high AND bin = least(floor(((x - low) * bins) / (high - low)), bins - 1)
    GROUP BY ALL
)
SELECT *, n / nullif(max(n) OVER (PARTITION BY layout), 0) AS relative_height FROM bars
