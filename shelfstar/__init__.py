"""Spark pipelines that turn crawled book-shop pages into clean records, a star schema and reports."""

__version__ = "0.1.0"
