"""Sinks for file exports, keyed tables that support upserts, and tables partitioned by time window."""
