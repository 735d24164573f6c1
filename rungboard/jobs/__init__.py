"""Batch jobs that read tables, apply the ladder rules and commit the results."""
