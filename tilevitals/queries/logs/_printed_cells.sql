-- The cells of every readable printed matrix, with the sums of their row, column and matrix.
WITH printed AS (
    SELECT path, (generate_subscripts(parts, 1) - 1)::INT AS eval_no,
           regexp_extract_all(regexp_extract(unnest(parts), '(?s)^\s*\[\[(.*?)\]\]', 1), '[^\[\]\s]+') AS words
    FROM (SELECT path, string_split(content, '*** Confusion matrix:')[2:] AS parts FROM run_logs)
), parsed AS (
    SELECT *, sqrt(len(words))::INT AS k,
           [try_cast(w AS DOUBLE) FOR w IN words IF regexp_full_match(w, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')] AS xs
    FROM printed
), cells AS (
    SELECT path, eval_no, k, generate_subscripts(xs, 1) - 1 AS place, unnest(xs)::BIGINT AS n
    FROM parsed
    WHERE k >= 2 AND len(words) = k * k AND len([x FOR x IN xs IF isfinite(x) AND x >= 0 AND x = floor(x)]) = k * k
)
SELECT path, eval_no, (place // k)::INT AS label, (place % k)::INT AS prediction, n,
       sum(n) OVER (PARTITION BY path, eval_no, label) AS row_sum,
       sum(n) OVER (PARTITION BY path, eval_no, prediction) AS column_sum,
       sum(n) OVER (PARTITION BY path, eval_no) AS total
FROM cells
