"""Spark jobs that measure how often a service request is followed by a code violation."""

__version__ = "0.1.0"
