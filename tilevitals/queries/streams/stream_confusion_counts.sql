SELECT run, eval_no, label::INT AS label, prediction, count(*) AS n FROM $_classified GROUP BY ALL
