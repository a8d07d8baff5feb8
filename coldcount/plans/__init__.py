"""Batch jobs that compose operators and control which outputs are written and in what order."""
