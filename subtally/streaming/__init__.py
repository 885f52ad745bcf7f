"""Incremental versions of the aggregations, fed by Structured Streaming."""
