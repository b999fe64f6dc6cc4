"""Models trained with Spark on features derived from events."""
