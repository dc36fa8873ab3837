SELECT * EXCLUDE (source_id, created_at, is_valid) FROM $latest_versions
