"""End-to-end jobs: read the stored tables, run a flow, return its result."""
