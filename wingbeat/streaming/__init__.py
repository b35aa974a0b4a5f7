"""Structured Streaming jobs that incrementally maintain result tables.

Each job has its own state directory for its checkpoint and tables. Restarting a job with the same
directory resumes it. The jobs do not use watermarks, so late records are never dropped.
"""
