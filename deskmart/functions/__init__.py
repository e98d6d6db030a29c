"""Reusable Spark SQL expressions for timestamps, exact ratios, text and service desk business rules.

Every function takes SQL expressions, usually column names, and returns an expression that can be
nested in any other. SQL strings can be defined once as constants, work with both `spark.sql` and the
DataFrame API, and let a wide mart be planned in a few JVM calls instead of thousands.
"""
