"""Readers and writers for files, databases and shared storage."""
