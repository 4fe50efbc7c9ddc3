"""Structured Streaming jobs over the raw feed and the log.

Each job stores its tables and checkpoint in its ``output`` directory. When restarted with the same directory, it
resumes from the checkpoint without data loss or duplicates.
"""
