"""Airshed: an air-quality data lake, its serving queries and its monitoring, on PySpark."""

__version__ = "0.1.0"
