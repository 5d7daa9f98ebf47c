"""Operators that turn a text corpus into training data for language models: filter, deduplicate, mix and pack.

Unless an operator says otherwise, each row is a separate document with an integer ``doc_id`` and a ``text`` column.
Null text is treated as empty, text is never truncated, and words are delimited by ASCII whitespace.
"""
