SELECT threshold,
       count(*) FILTER (risk_score >= threshold AND is_fraud) AS true_positives,
       count(*) FILTER (risk_score >= threshold AND NOT is_fraud) AS false_positives,
       count(*) FILTER (risk_score < threshold AND is_fraud) AS false_negatives,
       count(*) FILTER (risk_score < threshold AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       false_positives / nullif(false_positives + true_negatives, 0) AS false_positive_rate,
       (recall >= 0.95 AND false_positive_rate < 0.10) IS TRUE AS meets_target
FROM (SELECT CAST(step * 0.05 AS DECIMAL(3, 2)) AS threshold FROM range(21) AS steps(step))
LEFT JOIN $operational_transactions ON TRUE
GROUP BY threshold
