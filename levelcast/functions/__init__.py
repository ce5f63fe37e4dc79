"""Spark SQL expression builders.

Each takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``, ``where`` or
``expr``. The expressions are composable, use only built-in functions, and ignore the session time zone.
"""
