SELECT run, eval_no, total AS n, n_correct, n_correct / total AS accuracy, 100 * accuracy AS accuracy_pct,
       balanced_accuracy
FROM (
    SELECT run, eval_no, sum(n)::BIGINT AS total, (sum(n) FILTER (label = prediction))::BIGINT AS n_correct,
           if(count(row_share) = count(*), avg(row_share) FILTER (label = prediction), NULL) AS balanced_accuracy
    FROM $run_confusion_matrices
    GROUP BY run, eval_no
)
