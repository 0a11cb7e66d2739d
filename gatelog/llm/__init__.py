"""Operators that turn a corpus of documents into training data.

A corpus is a DataFrame with `doc_id` (long) and `text` columns. Nothing else in the library imports
this package.
"""
