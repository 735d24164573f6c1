"""Data sources and sinks: declared schemas, committed table folders and CSV files."""
