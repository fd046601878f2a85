"""Jobs that turn fetched API pages and listings into measurement messages."""
