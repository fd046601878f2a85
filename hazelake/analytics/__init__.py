"""Time-series and spatial analyses of air pollution."""
