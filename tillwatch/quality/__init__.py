"""Data quality checks, diagnostic reports, and monitoring of loads and checks over time."""
