"""Data sources and sinks: input directories, stored tables, files and databases."""
