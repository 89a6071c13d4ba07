"""Structured Streaming jobs for live log messages.

All jobs accept late and out-of-order messages. State is kept in tables rather than in Spark's
state store, so a micro-batch touches only the affected days, no state has to expire, and results
can be queried while the job runs.
"""
