"""Batch jobs. Each one reads sources, applies operators and can be rerun after a failure."""
