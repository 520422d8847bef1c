"""Load job configuration, execution and run records."""
