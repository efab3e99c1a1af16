"""Data sources and sinks: raw inputs, the Parquet warehouse and external databases."""
