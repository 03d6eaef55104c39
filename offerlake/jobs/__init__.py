"""Batch jobs. Each processes the given dates or paths and is safe to rerun."""
