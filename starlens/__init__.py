"""Sales and forecast analytics on PySpark, from raw exports to dashboard tables."""
