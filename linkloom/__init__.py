"""Link analysis of large page collections on Apache Spark."""

__version__ = "0.1.0"
