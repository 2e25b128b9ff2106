"""Point-in-time lookups and data quality checks for the SCD2 dimensions."""
