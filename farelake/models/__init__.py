"""Models fitted to clean trips: durations, fares, tips, demand and anomalies."""
