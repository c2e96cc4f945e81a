"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in a folder."""
