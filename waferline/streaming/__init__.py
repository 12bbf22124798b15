"""Structured Streaming versions of the pipelines, resumable from their checkpoints."""
