"""Lexicon-based sentiment analysis of social-media posts on Spark, for batch and streaming."""

__version__ = "0.1.0"
