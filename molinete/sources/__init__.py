"""Readers and writers for input tables, CSV and JSON files, web services and monthly tables."""
