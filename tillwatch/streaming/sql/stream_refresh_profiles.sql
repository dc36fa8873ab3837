SELECT * EXCLUDE (last_loaded_at) FROM $user_profiles
