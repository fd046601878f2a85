"""Data sources and sinks: folders, tables, topics, CSV and JDBC."""
