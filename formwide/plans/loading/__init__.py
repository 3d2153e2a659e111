"""Ingest the study's tables into Parquet from delimited dumps or directly from the database."""
