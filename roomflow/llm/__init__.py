"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents or pages; ``jobs``
applies them, with production parameters, to the tables of a data folder.
Nothing outside this package imports it.
"""
