"""Market-data pipelines on Spark: ingest raw data once, build tested marts, and serve SQL queries with limits."""

__version__ = "0.1.0"
