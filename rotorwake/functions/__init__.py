"""Column expressions that run in the JVM and are independent of the session time zone.

Parameters typed `str` take a column name or a SQL expression.
"""
