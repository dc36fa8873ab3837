WITH loads AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, created_at) AS slot,
           count(*) AS backlog_rows,
           max(epoch_us(created_at) - epoch_us(timestamp)) / 1e6 AS backlog_max_lag_seconds
    FROM transactions_raw
    GROUP BY slot
)
SELECT lag(slot) OVER (ORDER BY slot) + INTERVAL 30 MINUTE AS gap_start,
       slot AS gap_end,
       date_diff('minute', gap_start, gap_end) // 30 AS missed_loads,
       backlog_rows, backlog_max_lag_seconds
FROM loads
QUALIFY gap_start < gap_end
