"""Jobs that process aligned panels before any saved artifact is applied."""
