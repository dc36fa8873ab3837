"""Reports for dashboards, services and analysts. Each report takes a DataFrame and returns one."""
