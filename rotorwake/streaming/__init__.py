"""Structured Streaming jobs. Each resumes from its checkpoint and writes every result exactly once.

Each `start_...` function returns its active queries. With a trigger interval in `every`, such as
"10 seconds", they run until stopped; without one they process all available data and then terminate.
"""
