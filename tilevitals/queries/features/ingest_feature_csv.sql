WITH lines AS (
    SELECT path, generate_subscripts(parts, 1)::INT AS line_no, string_split(unnest(parts), ',') AS fields
    FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS parts FROM csv_files WHERE path LIKE 'features/%')
), parsed AS (
    SELECT path, line_no,
           [try_cast(f AS DOUBLE) FOR f IN fields
            IF regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')] AS xs
    FROM lines
    WHERE line_no > 1 AND len(fields) = 130
)
SELECT path, line_no, xs[1] AS lat, xs[2] AS lon, xs[4:] AS features
FROM parsed
WHERE len([x FOR x IN xs IF isfinite(x)]) = 130
