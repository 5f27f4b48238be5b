"""Retail customer analytics on Spark: RFM metrics, segments, value clusters and BI outputs."""

__version__ = "0.1.0"
