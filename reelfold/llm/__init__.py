"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite existing columns
of the same name and preserve all others. Nothing else in the library depends on this package.
"""
