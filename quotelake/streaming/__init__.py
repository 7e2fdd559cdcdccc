"""Structured Streaming jobs. Each keeps its progress in a checkpoint and resumes from it."""
