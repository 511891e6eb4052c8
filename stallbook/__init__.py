"""Spark accounting jobs for a marketplace seller with multiple accounts."""

__version__ = "0.1.0"
