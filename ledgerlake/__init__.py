"""A lending lakehouse on Apache Spark: exchange rates, loans and payments, raw to gold."""

__version__ = "0.1.0"
