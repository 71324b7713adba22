"""standings jobs."""
