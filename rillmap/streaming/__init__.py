"""Structured Streaming jobs.

Each job stores its checkpoint and tables in its own folder and resumes from there. Late and redelivered records are
never dropped, and results do not depend on batch boundaries or restarts.
"""
