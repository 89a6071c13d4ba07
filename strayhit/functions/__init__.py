"""Row-level SQL expression helpers.

Each function takes and returns Spark SQL expression strings for use with `selectExpr`, `where` or
`F.expr`. All expressions run in the JVM and are independent of the session time zone.
"""
