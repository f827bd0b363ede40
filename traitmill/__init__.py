"""Point-in-time entity features, audience segments and live scoring on Apache Spark."""

__version__ = "0.1.0"
