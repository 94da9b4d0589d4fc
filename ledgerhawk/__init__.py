"""Fraud analytics for payment ledgers and payment streams, built on PySpark."""

__version__ = "0.1.0"
