"""Batch jobs that modify stored tables. Each takes its inputs and target as arguments."""
