"""Analysis tasks: filter sessions, then compute length distributions, sample sessions and rank categories."""
