SELECT file_name, y, x, max(abs(g)) FILTER (NOT isnan(g)) AS saliency
FROM pixel_gradients
GROUP BY file_name, y, x
