"""Schemas, table readers, landed CSV files and the CSV sink."""
