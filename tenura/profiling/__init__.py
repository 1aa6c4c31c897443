"""Read-only profiling of source data and feature tables."""
