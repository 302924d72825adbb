"""Batch jobs that modify a warehouse or a database. Each is safe to rerun after an interruption."""
