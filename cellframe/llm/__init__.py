"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators select only the columns they need, so
extra input columns never cause name collisions. Invalid UTF-8 bytes are decoded as replacement characters.
"""
