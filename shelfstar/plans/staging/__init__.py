"""Jobs that load, profile and export the staging table, which stores every cleaned load."""
