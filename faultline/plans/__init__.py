"""Runnable jobs: each takes a session and the folder holding the landed
tables, reads what it needs, and returns its result as a DataFrame."""
