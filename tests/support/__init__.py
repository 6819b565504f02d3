"""Shared test utilities: row builders, a handwritten dataset and pure-Python reference implementations of the jobs."""
