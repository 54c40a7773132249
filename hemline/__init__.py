"""Hemline: a PySpark data lake (raw, bronze, silver and gold) for crawled product listings."""

__version__ = "0.1.0"
