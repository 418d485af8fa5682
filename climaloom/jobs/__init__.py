"""Batch jobs. Each reads from and writes to the given locations, validates its output and logs the outcome."""
