SELECT run, date_trunc('hour', scored_at) AS hour_start, count(*) AS n_rows, count(correct) AS n_valid,
       avg(correct) AS accuracy
FROM (SELECT DISTINCT prediction_id, run, scored_at FROM run_predictions WHERE len(logits) >= 2)
LEFT JOIN (SELECT prediction_id, (prediction = label)::INT AS correct FROM $_classified) USING (prediction_id)
GROUP BY ALL
