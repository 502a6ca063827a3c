"""Scalar functions.

Each takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. They use only built-in functions, and an entire record layout
is passed to Spark in one call instead of thousands of column operations.
"""
