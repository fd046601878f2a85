"""Data quality reports on source feed issues and the impact of the cleaning rules."""
