"""Column expressions shared by the jobs: log patterns, value conversion, UTC time buckets."""
