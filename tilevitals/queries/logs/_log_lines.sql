-- Every line of every log, with the finite decimal number after its last colon, if there is one.
WITH lines AS (
    SELECT path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS parts FROM run_logs)
), numbers AS (
    SELECT *, try_cast(regexp_extract(line, ':\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*\z', 1) AS DOUBLE) AS x
    FROM lines
)
SELECT path, coalesce(string_split(path, '/')[-2], '') AS model, line_no, line, if(isfinite(x), x, NULL) AS number
FROM numbers
