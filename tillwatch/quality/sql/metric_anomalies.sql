WITH operational AS $operational_transactions,
calendar AS (
    SELECT CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
                AS DATE) AS metric_date
    FROM operational
),
metrics AS (
    SELECT unnest(['volume', 'amount', 'fraud_rate']) AS metric, metric_date,
           unnest([count(amount), CAST(ifnull(sum(amount), 0) AS DOUBLE),
                   avg(CAST(is_fraud AS INTEGER))]) AS value
    FROM calendar
    LEFT JOIN operational ON transaction_date = metric_date
    GROUP BY metric_date
)
SELECT metric, metric_date, value,
       avg(value) OVER baseline AS baseline_mean,
       stddev_samp(value) OVER baseline AS baseline_stddev,
       if(count(*) OVER baseline = 14 AND count(DISTINCT value) OVER baseline > 1,
          (value - baseline_mean) / baseline_stddev, NULL) AS z_score,
       (abs(z_score) > 3) IS TRUE AS is_anomaly
FROM metrics
WINDOW baseline AS (PARTITION BY metric ORDER BY metric_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
