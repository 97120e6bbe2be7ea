WITH scores AS (
    SELECT path, eval_no, avg(n / row_sum) AS score
    FROM $_printed_cells
    WHERE label = prediction
    GROUP BY path, eval_no
    HAVING min(row_sum) > 0
)
SELECT path, coalesce(string_split(path, '/')[-2], '') AS model, count(*)::INT AS n_scored,
       min(eval_no) FILTER (best - score <= 1e-12) AS best_eval_no, best AS best_balanced_accuracy
FROM (SELECT *, max(score) OVER (PARTITION BY path) AS best FROM scores)
GROUP BY path, best
