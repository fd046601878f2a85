"""The keyed serving table and the three views that applications read."""
