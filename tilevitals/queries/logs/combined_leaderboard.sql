SELECT path, model, plain.best_eval_no AS accuracy_eval_no, best_accuracy,
       balanced.best_eval_no AS balanced_eval_no, best_balanced_accuracy
FROM $accuracy_leaderboard AS plain FULL JOIN $balanced_accuracy_leaderboard AS balanced USING (path, model)
