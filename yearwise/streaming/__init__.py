"""Streaming jobs that incrementally update tables and handle late, duplicate or out-of-order input."""
