"""Jobs that span multiple layers: the full build with data quality checks, and the incremental refresh."""
