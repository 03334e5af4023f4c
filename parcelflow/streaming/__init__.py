"""Structured Streaming jobs over deed deliveries arriving as Parquet files."""
