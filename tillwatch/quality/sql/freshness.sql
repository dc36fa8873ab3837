SELECT CAST(created_at AS DATE) AS load_date,
       count(*) AS row_count,
       count(*) FILTER (seconds < 0) AS future_rows,
       max(seconds) AS max_lag_seconds,
       quantile_cont(seconds, 0.5) AS median_lag_seconds,
       quantile_cont(seconds, 0.95) AS p95_lag_seconds,
       count(*) FILTER (seconds <= 3600) / count(*) AS within_target_share
FROM (SELECT *, (epoch_us(created_at) - epoch_us(timestamp)) / 1e6 AS seconds FROM transactions_raw)
GROUP BY 1
