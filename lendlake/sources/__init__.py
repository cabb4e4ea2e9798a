"""Inputs (CSV and Parquet exports, stored tables) and sinks (tables, JDBC, CSV)."""
