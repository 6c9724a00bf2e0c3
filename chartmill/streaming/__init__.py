"""Structured Streaming jobs.

Each job reads new files from an input table's folder. By default it stops after processing all available
data. Rerunning it with the same work schema resumes from its checkpoint.
"""
