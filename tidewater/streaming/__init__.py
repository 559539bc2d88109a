"""Structured Streaming sources, jobs and idempotent sinks."""
