"""Pipelines that chain several jobs, each reading the stored output of the previous one."""
