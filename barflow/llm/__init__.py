"""Operators that turn a raw text corpus into training data for language models.

Operators read the `doc_id` and `text` columns unless documented otherwise. Null text is treated as empty, and text is
never truncated. Nothing else in the library depends on this package.
"""
