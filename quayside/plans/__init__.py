"""End-to-end jobs.  Each takes a session and its inputs and returns a frame."""
