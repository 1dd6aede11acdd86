"""Read-only analyses. Every report takes ``(spark, source)`` and returns a DataFrame."""
