"""strata: relational analytics, table maintenance, data-quality checks, document
extraction, column encryption and a restartable bronze -> silver -> gold streaming
pipeline, expressed as Spark DataFrame / SQL / Structured Streaming plans."""

__all__ = ["__version__"]
__version__ = "0.1.0"
