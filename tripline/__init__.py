"""Batch and streaming jobs for metered taxi trips, built on Spark DataFrames.

Layers: raw files land in bronze; silver holds trips enriched with pickup and
dropoff zones, derived features and implausible records removed; gold holds
summaries. The speed layer turns silver samples into JSON messages and keeps
restart-safe running fare totals per vendor with Structured Streaming.
"""

__version__ = "0.1.0"
