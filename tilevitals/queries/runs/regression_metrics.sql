SELECT run, eval_no, count(*) AS n, avg((estimate - target) ^ 2) AS mse,
       CASE WHEN count(DISTINCT estimate) > 1 AND count(DISTINCT target) > 1
            THEN corr(estimate, target) END AS correlation
FROM $_estimated
GROUP BY run, eval_no
