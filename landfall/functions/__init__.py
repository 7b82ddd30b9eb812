"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so it works in `selectExpr`, `where`,
`F.expr` and `spark.sql`. All of them compile to built-in expressions and never raise on invalid
data, whether or not ANSI mode is enabled.
"""
