-- The valid regression outputs, each once.
SELECT DISTINCT ON (prediction_id) *, logits[1] AS estimate
FROM run_predictions
WHERE isfinite(target) AND len(logits) = 1 AND isfinite(logits[1])
