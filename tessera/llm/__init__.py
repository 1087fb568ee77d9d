"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with a general interface and, at its end, the named query that
applies it to a folder of tables. ``words``, ``links`` and ``storage`` hold what several of them share.
"""
