"""Streaming jobs that incrementally update tables as files and rows arrive."""
