"""Structured Streaming jobs: incremental index maintenance, query answering, audits."""
