SELECT run, eval_no, label AS class_no, (sum(n) OVER (PARTITION BY run, eval_no, label))::BIGINT AS support,
       row_share AS tpr,
       (sum(n) OVER (PARTITION BY run, eval_no, prediction) - n)
           / nullif(sum(n) OVER (PARTITION BY run, eval_no) - support, 0) AS fpr,
       1 - fpr AS tnr
FROM $run_confusion_matrices
QUALIFY label = prediction
