"""Jobs that load the star schema from staging, maintain its integrity and report on it."""
