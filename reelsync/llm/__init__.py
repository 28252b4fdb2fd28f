"""Operators for preparing text corpora: tokenizing, filtering, deduplicating and mixing.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a snapshot folder. Functions that run in Python workers are
imported there by name, so executors need this package on their path
(``--py-files`` or an installed copy).
"""
