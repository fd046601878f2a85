"""Air-quality data processing on Spark, from fetched API pages to dashboard files."""

__version__ = "0.1.0"
