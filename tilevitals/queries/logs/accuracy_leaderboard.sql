SELECT path, coalesce(string_split(path, '/')[-2], '') AS model, count(*)::INT AS n_evals,
       first(eval_no ORDER BY accuracy DESC NULLS LAST, eval_no) AS best_eval_no, max(accuracy) AS best_accuracy
FROM $logged_accuracy_curves
GROUP BY path
HAVING count(accuracy) > 0
