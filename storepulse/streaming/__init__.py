"""Structured Streaming jobs that keep scorecard inputs current as rows arrive."""
