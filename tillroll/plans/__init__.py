"""End-to-end jobs.  Each module groups the jobs over one kind of data."""
