"""Assess, migrate and replicate relational databases with Spark."""

__version__ = "0.1.0"
