"""Reports on listening activity by song, user and time."""
