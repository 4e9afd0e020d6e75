"""Operators that turn a crawled corpus into training data for language models.

Unless documented otherwise, documents are rows with a long ``doc_id`` and a string ``text``.
Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and text is never truncated.
"""
