"""Rental listing analysis and rent estimation on Apache Spark."""

__version__ = "0.1.0"
