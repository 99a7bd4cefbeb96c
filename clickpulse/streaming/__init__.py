"""Structured Streaming jobs: in-order event-time rankings and hourly counts,
live unique visitors, running funnel totals and continuous validated ingest.

Every job writes through ``foreachBatch`` into folders named by batch id, each
overwritten when Spark replays that batch after a failure, and keeps its
progress in a checkpoint folder, so a stopped job resumes without loss or
double counting.
"""
