SELECT * EXCLUDE (last_loaded_at) FROM $daily_aggregates
