"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator with its general interface, and a query
function of (spark, data_dir) that applies it to a whole table. Nothing else
in the library imports this package.
"""
