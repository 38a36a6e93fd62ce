"""Sinks for partitioned tables, versioned tables and map payloads."""
