"""Batch jobs that apply operators to the stored tables and are safe to interrupt and rerun."""
