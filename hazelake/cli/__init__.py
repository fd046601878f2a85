"""Command-line interface with one subcommand per job, for use with any scheduler."""
