"""Incremental jobs. Each processes the data added since its last run and is safe to interrupt at any point."""
