"""Flight-delay and music-listening analytics on Apache Spark."""

__version__ = "0.1.0"
