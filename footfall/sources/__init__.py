"""Readers for log files and stored tables, plus file-based replay of archived tables."""
