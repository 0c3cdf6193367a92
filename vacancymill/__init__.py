"""Job-market analytics on Apache Spark: ingest, enrich and aggregate job postings."""

__version__ = "0.1.0"
