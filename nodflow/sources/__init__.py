"""Sources: Parquet tables, landed feed files and their text lines."""
