WITH binned AS (
    SELECT transaction_date < DATE '2024-02-01' AS is_baseline, risk_score,
           CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
           least(floor(risk_score * 10), 9) AS score_bin
    FROM $operational_transactions
),
shares AS (
    SELECT week_start, count(*) AS transactions, avg(risk_score) AS avg_risk_score,
           (count(*) FILTER (score_bin = bin) + 0.5) / (count(*) + 5) AS week_share,
           (SELECT (count(*) FILTER (b.score_bin = bins.bin) + 0.5) / (count(*) + 5)
            FROM binned AS b WHERE b.is_baseline) AS baseline_share
    FROM binned, range(10) AS bins(bin)
    WHERE NOT is_baseline
    GROUP BY week_start, bin
)
SELECT week_start, transactions, min(avg_risk_score) AS avg_risk_score,
       sum((week_share - baseline_share) * ln(week_share / baseline_share)) AS psi
FROM shares
GROUP BY 1, 2
