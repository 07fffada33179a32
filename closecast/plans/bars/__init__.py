"""Jobs that process the downloaded bars."""
