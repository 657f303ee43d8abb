"""Bronze, silver and gold lakehouse jobs on Apache Spark."""

__version__ = "0.1.0"
