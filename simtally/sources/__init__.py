"""Data sources and sinks: Parquet, databases, workbooks, report folders and text files."""
