"""Data sources and sinks: Parquet inputs, warehouse tables, CSV files and scratch space."""
