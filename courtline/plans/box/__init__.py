"""box jobs."""
