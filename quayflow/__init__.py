"""Layered batch, incremental and streaming analytics on freight shipments, built on PySpark."""

__version__ = "0.1.0"
