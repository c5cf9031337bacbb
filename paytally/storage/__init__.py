"""Date-partitioned Parquet tables and the metadata that makes writes idempotent."""
