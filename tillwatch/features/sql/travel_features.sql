WITH legs AS (
    SELECT transaction_id, user_id, latitude, longitude,
           lag(transaction_id) OVER visits AS previous_transaction_id,
           lag(latitude) OVER visits AS from_latitude,
           lag(longitude) OVER visits AS from_longitude,
           epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER visits) AS micros
    FROM $operational_transactions
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW visits AS (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id)
)
SELECT transaction_id, user_id, previous_transaction_id,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(latitude - from_latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(from_latitude))
             * sin(radians(longitude - from_longitude) / 2) ^ 2
       ))) AS distance_km,
       micros / 1e6 AS elapsed_seconds,
       distance_km * 3600 / nullif(elapsed_seconds, 0) AS speed_kmh
FROM legs
WHERE previous_transaction_id IS NOT NULL
