"""Preparing text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies the
operators to a folder of tables.  Nothing else in the library imports this package.
"""
