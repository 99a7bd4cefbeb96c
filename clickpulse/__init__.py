"""clickpulse: clickstream analytics on Spark.

Hot items and hot URLs over sliding event-time windows, hourly page views and
unique visitors (exact, bitmap-hashed and sketched), per-behavior event counts,
validated ingest of landed CSV files, web access logs and message-topic records,
and a versioned key-value result store, for batch tables and Structured
Streaming alike. Every job is a plain DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
