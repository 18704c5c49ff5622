"""Starforge: builds, validates and analyses a toy-brick catalog warehouse on Apache Spark."""

__version__ = "0.1.0"
