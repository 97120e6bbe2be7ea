SELECT DISTINCT ON (run, dhsid) run, dhsid, eval_no, prediction_id, label, target, logits
FROM run_predictions
WHERE dhsid IS NOT NULL AND len(logits) >= 1 AND len([z FOR z IN logits IF isfinite(z)]) = len(logits)
ORDER BY eval_no DESC, prediction_id DESC
