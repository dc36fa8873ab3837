WITH polled AS (
    SELECT DISTINCT _id, is_fraud, timestamp,
           time_bucket(INTERVAL 30 MINUTE, stored_at) + INTERVAL 30 MINUTE AS polled_at
    FROM transaction_docs
),
judged AS (
    SELECT look_back_minutes, _id, is_fraud,
           (timestamp >= polled_at - to_minutes(look_back_minutes)) IS NOT TRUE AS is_missed
    FROM (VALUES (30), (60), (90), (120), (1440)) AS setting(look_back_minutes)
    LEFT JOIN polled ON TRUE
)
SELECT look_back_minutes,
       count(_id) AS documents,
       count(_id) FILTER (is_missed) AS missed,
       count(_id) FILTER (is_missed AND is_fraud) AS missed_fraud,
       missed / nullif(documents, 0) AS missed_share
FROM judged
GROUP BY 1
