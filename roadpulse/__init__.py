"""roadpulse: road-sensor telemetry analytics on Apache Spark.

Decodes and validates junction sensor messages, computes event-time congestion
windows and critical speed alerts, serves the dashboard's live status, hourly
profile and deployment ranking, exports daily reports and runs the streaming
jobs that keep the stored logs current. Every job is a DataFrame plan shared
between batch and Structured Streaming.
"""

__version__ = "0.1.0"
