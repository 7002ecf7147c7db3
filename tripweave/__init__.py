"""Batch and streaming enrichment of bike-share trips with station data, built on PySpark."""

__version__ = "0.1.0"
