"""Jobs that process staged CSV files."""
