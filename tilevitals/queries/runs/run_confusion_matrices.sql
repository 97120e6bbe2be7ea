WITH outputs AS $_classified,
labels AS (
    SELECT *, unnest(range(k))::INT AS label FROM (SELECT run, eval_no, max(len(logits)) AS k FROM outputs GROUP BY ALL)
), cells AS (
    SELECT run, eval_no, grid.label, prediction, count(prediction_id) AS n
    FROM (SELECT *, unnest(range(k))::INT AS prediction FROM labels) AS grid
    LEFT JOIN outputs USING (run, eval_no, label, prediction)
    GROUP BY ALL
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY run, eval_no, label), 0) AS row_share FROM cells
