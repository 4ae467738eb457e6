"""Exact reports on revenue, routes, demand and fleet utilization."""
