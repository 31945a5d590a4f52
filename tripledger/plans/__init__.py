"""Idempotent batch jobs that modify stored tables. Each is safe to rerun after success or failure."""
