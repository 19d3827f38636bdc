"""Smart-plug energy analytics on Apache Spark: ingest, averages, reports, streams and models."""

__version__ = "0.1.0"
