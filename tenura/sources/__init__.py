"""Sources and sinks: input datasets, delimited files, persisted tables and scratch storage."""
