SELECT user_id FROM $user_profiles WHERE fraud_rate > 0.7
