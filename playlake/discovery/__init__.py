"""Music discovery: song transitions, related artists and similar listeners."""
