"""games jobs."""
