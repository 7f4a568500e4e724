"""Jobs that maintain and audit the archive of typed trades."""
