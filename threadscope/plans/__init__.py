"""End-to-end reports and jobs."""
