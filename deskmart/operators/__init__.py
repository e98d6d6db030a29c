"""General-purpose DataFrame operators that stay parallel under key skew.

They contain no ticket-specific logic. Each replaces a Spark built-in, such as `percentile` or a
window function, that would shuffle all rows for a key into a single task.
"""
