"""Storage for tables and job state as plain Parquet and JSON on any Spark-compatible file system."""
