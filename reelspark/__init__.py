"""Analytics, loading and table maintenance for a video-on-demand service, on PySpark."""

__version__ = "0.1.0"
