SELECT CAST(r.timestamp AS DATE) AS event_date,
       CASE w.is_valid WHEN TRUE THEN 'kept' WHEN FALSE THEN 'rejected' ELSE 'superseded' END
           AS outcome,
       count(*) AS row_count,
       CAST(ifnull(sum(r.amount), 0) AS DECIMAL(25, 2)) AS raw_amount,
       CAST(ifnull(sum(abs(r.amount)), 0) AS DECIMAL(25, 2)) AS cleaned_amount,
       count(*) FILTER ((r.amount >= 0) IS NOT TRUE) AS repaired_amounts,
       count(*) FILTER ((r.risk_score BETWEEN 0 AND 1) IS NOT TRUE) AS repaired_scores,
       count(*) FILTER (r.is_fraud IS NULL) AS defaulted_flags
FROM transactions_raw AS r
LEFT JOIN $latest_versions AS w USING (source_id)
GROUP BY 1, 2
