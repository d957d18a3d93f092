"""Tagloom: Spark batch and streaming jobs that compute user-profile tags for an online shop."""

__version__ = "0.1.0"
