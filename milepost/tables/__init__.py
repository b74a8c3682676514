"""Parquet tables in the Spark catalog, overwritten by swapping their location."""
