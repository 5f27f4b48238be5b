"""Batch jobs that read inputs, apply operators and persist the results."""
