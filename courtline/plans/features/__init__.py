"""features jobs."""
