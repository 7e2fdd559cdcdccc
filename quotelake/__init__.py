"""A PySpark lakehouse for crawled coin prices: ingestion, star schema, warehouse and analytics."""

__version__ = "0.1.0"
