-- Each cluster's first feature row, and whether its vector is complete.
SELECT *, coalesce(len(features) = 127 AND len([x FOR x IN features IF isfinite(x)]) = 127, false) AS complete
FROM location_features
WHERE dhsid IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY dhsid)
