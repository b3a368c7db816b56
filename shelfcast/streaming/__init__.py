"""Structured Streaming jobs that incrementally update stored tables.

Late-arriving rows are never dropped, and results do not depend on micro-batch boundaries. Each
job stores its tables and checkpoint in one folder and resumes from it on restart.
"""
