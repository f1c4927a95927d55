"""Structured Streaming jobs: incremental intake, arrival windows and streaming upserts."""
