"""Readers and writers: Parquet tables, CSV exports and GeoJSON layers."""
