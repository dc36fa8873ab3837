"""Graph analysis of accounts linked by shared addresses and money transfers."""
