"""Readers and writers: staged Parquet tables, raw delimited extracts, archives, slices
and CSV exports."""
