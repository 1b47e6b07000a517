"""Restaurant review analytics on Spark: loading, deception scoring, word profiles and reports."""

__version__ = "0.1.0"
