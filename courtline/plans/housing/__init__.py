"""housing jobs."""
