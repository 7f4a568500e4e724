"""Command-line options and subcommands."""
