"""Data quality reports on input issues and their impact on the warehouse."""
