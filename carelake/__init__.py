"""Customer-care analytics for subscription businesses, on Apache Spark."""

__version__ = "0.1.0"
