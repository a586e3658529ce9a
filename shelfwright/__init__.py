"""Spark jobs that keep a book catalog and its question index consistent."""

__version__ = "0.1.0"
