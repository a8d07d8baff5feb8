"""Streaming jobs that incrementally update stored tables as input arrives.

A recount can arrive months late, so the jobs use no watermarks and never drop late data. Results
are independent of arrival order, batch boundaries and restarts.
"""
