"""Structured Streaming jobs, from input streams to stored tables and reports."""
