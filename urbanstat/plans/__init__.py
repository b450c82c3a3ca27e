"""Reports, batch jobs and ready-made queries."""
