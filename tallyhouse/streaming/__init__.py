"""Structured Streaming versions of the jobs.

Each function returns a ``DataStreamWriter`` that checkpoints to the back office's directory;
the caller sets a trigger and starts it. Payments can arrive days late and must still be counted, so
no job uses a watermark. State that grows with the row count is therefore kept in date-partitioned
tables rather than in the state store, and each micro-batch reads only the partitions it affects.
"""
