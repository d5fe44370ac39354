"""A settlement warehouse for a food-delivery marketplace, built on PySpark."""

__version__ = "0.2.0"
