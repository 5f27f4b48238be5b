"""Data sources and sinks: schemas, Parquet, CSV, JSON and the table store."""
