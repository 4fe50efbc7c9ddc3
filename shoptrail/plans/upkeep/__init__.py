"""Jobs that load, validate, clean and update the stored tables."""
