"""A star-schema data lake for a music streaming app, and the analyses that run on it."""

__version__ = "0.1.0"
