"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator with its general interface and, at the end, a query
that applies it to a folder of tables.  Nothing else in the package imports this one.
"""
