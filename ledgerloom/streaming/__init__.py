"""Structured Streaming jobs over the topic: ingest fan-out, snapshots, windows, dedupe."""
