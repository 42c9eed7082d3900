"""Daily feed loading, quality control and reporting for a short-stay rental business, on Spark."""

__version__ = "0.1.0"
