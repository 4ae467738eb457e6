"""Iterative graph jobs, with zones as nodes and routes as edges."""
