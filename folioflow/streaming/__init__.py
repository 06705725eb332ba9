"""Structured Streaming jobs.

Each `start_*` function returns its running query. With a `poll_interval` such as "2 seconds", the
query runs until stopped; without one, it processes all available data and terminates. Restarting
with the same `checkpoint_dir` resumes from the last checkpoint.
"""
