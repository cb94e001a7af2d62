"""Readers and writers for the feed, archive, topics, search index, lexicons and tables."""
