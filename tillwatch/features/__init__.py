"""Point-in-time transaction features for fraud scoring. No feature uses later transactions."""
