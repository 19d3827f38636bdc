"""Structured Streaming jobs for the message topic. Each resumes from the checkpoint in its store."""
