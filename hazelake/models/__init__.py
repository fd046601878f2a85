"""Models fitted to sensor readings with Spark ML or SQL aggregates."""
