"""Data sources: buckets, topics, relational databases and Parquet exports."""
