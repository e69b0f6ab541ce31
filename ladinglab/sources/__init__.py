"""Data sources and sinks: input tables, CSV exports, the warehouse and scratch storage."""
