"""Structured Streaming forms of the jobs: sources, sinks, keyed state and the stream jobs."""
