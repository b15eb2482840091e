"""A Spark data warehouse for fatal road crashes: loading, auditing, repair, reporting and data mining."""

__version__ = "0.1.0"
