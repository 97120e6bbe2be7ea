WITH kept AS (
    SELECT run, eval_no, balanced_accuracy, coalesce(max(balanced_accuracy) OVER earlier, 0) AS previous_best
    FROM $run_accuracy
    WINDOW earlier AS (PARTITION BY run ORDER BY eval_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY balanced_accuracy - previous_best > 1e-12
)
SELECT *, eval_no = max(eval_no) OVER (PARTITION BY run) AS is_final FROM kept
