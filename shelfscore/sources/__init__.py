"""Input readers and result storage for the jobs."""
