WITH stamps AS (
    SELECT (transaction_date, currency, transaction_type, merchant_category, country) AS segment,
           max(loaded_at) AS loaded_at
    FROM $incremental_load_times
    GROUP BY 1
)
SELECT daily.* REPLACE (stamps.loaded_at AS last_loaded_at)
FROM $daily_aggregates AS daily
JOIN stamps ON segment IS NOT DISTINCT FROM
    (transaction_date, currency, transaction_type, merchant_category, country)
