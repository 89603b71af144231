"""Structured Streaming jobs. Each resumes from the checkpoints kept in its output folder."""
