SELECT model, count(*) OVER (PARTITION BY model) AS n_runs, path AS best_path, best_eval_no, best_accuracy
FROM $accuracy_leaderboard
QUALIFY row_number() OVER (PARTITION BY model ORDER BY best_accuracy DESC, path) = 1
