"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one, for use in `selectExpr`, `where`
or `F.expr`. The expressions use only built-in functions, so they run entirely in the JVM and can be
nested inside the lambdas of higher-order functions.
"""
