"""Readers for the warehouse's inputs: Parquet tables, JDBC, the event topic and the change log."""
