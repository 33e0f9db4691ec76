"""Batch jobs that persist their results to an output folder and are safe to interrupt and rerun."""
