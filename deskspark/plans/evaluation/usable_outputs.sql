-- The logged outputs whose logits are all finite, with the winning position and the softmax denominator.
SELECT *, list_position(logits, largest) - 1 AS predicted_code,
    list_sum(list_transform(logits, lambda logit: exp(logit - largest))) AS shifted_sum
FROM (SELECT *, list_max(logits) AS largest FROM epoch_logits)
WHERE len(logits) > 0 AND len(logits) = len(list_filter(logits, lambda logit: isfinite(logit)))
