"""Music discovery: related songs, artists and listeners."""
