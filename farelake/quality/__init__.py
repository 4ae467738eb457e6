"""Data quality checks for deliveries, the zone lookup and the message feed."""
