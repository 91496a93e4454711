"""Batch jobs that compose the operators and write their results: load, stage, transform and publish."""
