"""Data sources and sinks: source tables, CSV folders, the Parquet lake and databases."""
