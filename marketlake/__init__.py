"""Market price data on Spark: feed decoding, history requests, a monthly lake and its catalog."""

__version__ = "0.1.0"
