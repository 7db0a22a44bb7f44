"""Daily stock prices and market-capitalisation indexes on Apache Spark."""

__version__ = "0.1.0"
