"""Usage reports: traffic by feature, location and time, and performance."""
