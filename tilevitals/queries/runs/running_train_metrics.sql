SELECT run, epoch, step, count(*) OVER so_far AS n_steps, avg(loss) FILTER (isfinite(loss)) OVER so_far AS mean_loss,
       sum(correct) OVER so_far / nullif(sum(n) FILTER (correct IS NOT NULL) OVER so_far, 0) AS accuracy
FROM (SELECT DISTINCT ON (run, epoch, step) * FROM train_steps)
WINDOW so_far AS (PARTITION BY run, epoch ORDER BY step)
QUALIFY step % 200 = 0
