WITH losses AS (
    SELECT run, eval_no, batch_no,
           1 - count(*) OVER (PARTITION BY run, label) / count(*) OVER (PARTITION BY run) AS weight,
           list_max(logits) - logits[label + 1] + ln(list_sum([exp(z - list_max(logits)) FOR z IN logits])) AS loss
    FROM $_classified
), batches AS (
    SELECT run, eval_no, count(*) AS size, sum(weight * loss) AS total, nullif(sum(weight), 0) AS mass
    FROM losses
    GROUP BY run, eval_no, batch_no
)
SELECT run, eval_no, sum(size)::BIGINT AS n, sum(total) / sum(mass) AS mean_loss, sum(total / mass) AS batch_loss_sum
FROM batches
GROUP BY run, eval_no
