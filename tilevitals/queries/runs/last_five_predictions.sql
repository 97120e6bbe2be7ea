SELECT run, eval_no,
       (row_number() OVER (PARTITION BY run, eval_no ORDER BY batch_no DESC, prediction_id DESC))::INT AS from_end,
       prediction_id, dhsid, estimate, target
FROM $_estimated
QUALIFY from_end <= 5
