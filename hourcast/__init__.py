"""Next-hour weather forecasting on Spark: ingest, clean, train, serve, reconcile and report."""

__version__ = "0.1.0"
