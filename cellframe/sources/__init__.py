"""Data sources other than the SQL queries that a load accepts directly."""
