"""teams jobs."""
