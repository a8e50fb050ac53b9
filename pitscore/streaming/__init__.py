"""Streaming jobs. Each processes all available files and returns its output table.

When rerun with the same ``output`` directory, a job resumes from its checkpoint and reads only new
files. ``files_per_batch`` caps the number of files per micro-batch and does not affect the result.
"""
