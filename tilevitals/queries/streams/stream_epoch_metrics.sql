SELECT run, epoch, count(*) AS n_steps, max(step) AS last_step,
       count(*) - count(*) FILTER (isfinite(loss)) AS n_bad_losses, avg(loss) FILTER (isfinite(loss)) AS mean_loss,
       sum(correct) / nullif(sum(n) FILTER (correct IS NOT NULL), 0) AS accuracy
FROM (SELECT DISTINCT ON (run, epoch, step) * FROM train_steps)
GROUP BY run, epoch
