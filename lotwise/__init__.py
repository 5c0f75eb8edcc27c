"""Spark pipelines for marketplace listings, from crawled pages to price suggestions."""

__version__ = "0.2.0"
