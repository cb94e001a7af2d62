"""Operators that turn a raw text corpus into training data for language models.

A *document* is a row with an integer ``doc_id`` and a ``text``. Its *words* are the tokens
delimited by ASCII whitespace. Nothing outside this subpackage depends on it.
"""
