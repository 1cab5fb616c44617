"""Corpus preparation for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns
are ignored or passed through unchanged, regardless of their names.
"""
