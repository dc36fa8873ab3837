WITH stamps AS (SELECT user_id, max(loaded_at) AS loaded_at FROM $incremental_load_times GROUP BY 1)
SELECT profiles.* REPLACE (stamps.loaded_at AS last_loaded_at)
FROM $user_profiles AS profiles
JOIN stamps USING (user_id)
