"""Demand forecasting per geohash cell and time slot, on Apache Spark."""

__version__ = "0.1.0"
