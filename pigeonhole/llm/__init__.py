"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Nothing else in the package depends on this subpackage.
"""
