"""Numerical kernels that run inside Spark tasks, on one Arrow batch of series at a time."""
