"""Film rental jobs: star schemas, extracts and data quality checks."""
