"""Batch job entry points that take paths and read, transform, write and report on the data.

Each job returns a DataFrame and is also available as a subcommand of `python -m rotorwake`.
"""
