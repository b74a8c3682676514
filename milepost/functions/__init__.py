"""Scalar functions implemented as Spark SQL expressions.

Each takes and returns SQL strings for use in ``selectExpr``, ``where``, ``expr`` or ``spark.sql``.
All run in the JVM, return null instead of failing on invalid input, and are independent of the
session time zone and ANSI mode. Arguments may be evaluated more than once, so pass a column or
field rather than an expensive expression.
"""
