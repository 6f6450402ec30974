"""Structured Streaming jobs that incrementally update tables from files in an input directory."""
