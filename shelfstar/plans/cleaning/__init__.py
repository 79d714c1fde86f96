"""Jobs that clean raw product records and report on the changes made."""
