"""Dashboard file exports and the metrics for each dashboard sheet."""
