"""Test helpers: comparison utilities, synthetic data and pure-Python reference implementations of the jobs."""
