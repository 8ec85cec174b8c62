"""Readers and writers: input tables, CSV and JSON files, incremental tables and the query store."""
