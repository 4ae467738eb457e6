"""Approximate aggregations using sketches and samples, with documented error bounds."""
