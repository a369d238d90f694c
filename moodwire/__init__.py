"""Text and sentiment analytics for news feeds and video comments, built on PySpark."""

__version__ = "0.1.0"
