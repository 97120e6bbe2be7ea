-- The valid classification outputs, each once, with the predicted class.
SELECT DISTINCT ON (prediction_id) *, (list_position(logits, list_max(logits)) - 1)::INT AS prediction
FROM run_predictions
WHERE len(logits) >= 2 AND len([z FOR z IN logits IF isfinite(z)]) = len(logits) AND label >= 0 AND label < len(logits)
