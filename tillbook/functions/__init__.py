"""Row-level and aggregate expressions that use only Spark's built-in functions.

Expressions used by data-quality rules are Spark SQL strings (`Sql`), like the rules themselves.
The others are `Column`s.
"""
