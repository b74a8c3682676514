"""Milepost: ingest, validate and analyse road-network and incident data with Spark."""

__version__ = "0.1.0"
