-- The isotonic fit at a score: over all starts at or below it, the greatest of the least fraud
-- rate that a run of scores from that start to at least this one can have.
WITH counts AS (
    SELECT risk_score, count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions
    FROM $operational_transactions
    GROUP BY 1
),
runs AS (
    SELECT low.risk_score AS run_start, high.*,
           sum(high.fraud_transactions) OVER run / sum(high.transactions) OVER run AS rate
    FROM counts AS low
    JOIN counts AS high ON high.risk_score >= low.risk_score
    WINDOW run AS (PARTITION BY low.risk_score ORDER BY high.risk_score)
)
SELECT risk_score, transactions, fraud_transactions, max(least_rate) AS calibrated_probability
FROM (SELECT *, min(rate) OVER (PARTITION BY run_start ORDER BY risk_score DESC) AS least_rate FROM runs)
GROUP BY 1, 2, 3
