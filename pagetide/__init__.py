"""A Spark warehouse for daily page views and event feeds: ingest, load, marts and correlation reports."""

__version__ = "0.1.0"
