"""Readers and writers: tables, text files, topics and stored state."""
