"""A Spark data warehouse for repeatedly crawled product listings."""

__version__ = "0.1.0"
