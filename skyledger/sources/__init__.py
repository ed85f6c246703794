"""Readers and writers for data lake tables, CSV and JSON files, stored tables and the tracking service."""
