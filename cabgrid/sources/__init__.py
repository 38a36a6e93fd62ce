"""Ride data sources: Parquet tables, trip files and message topics."""
