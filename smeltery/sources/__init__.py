"""Data sources and sinks: CSV feeds, Parquet extracts and the warehouse."""
