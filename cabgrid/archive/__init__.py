"""Persisted tables that are updated incrementally as files and corrections arrive."""
