"""Cancer staging from a diagnosis registry and French clinical reports, on Spark."""

__version__ = "0.1.0"
