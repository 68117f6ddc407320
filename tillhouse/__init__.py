"""Tillhouse: a retail sales warehouse and its analytics, built on Spark DataFrames."""

__version__ = "0.1.0"
