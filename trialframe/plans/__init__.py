"""One function per analysis, each taking ``(spark, root)`` and returning a DataFrame."""
