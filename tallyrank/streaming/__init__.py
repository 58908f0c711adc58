"""Structured Streaming forms of the jobs, with checkpoints and exactly-once outputs."""
