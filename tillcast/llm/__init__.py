"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (or pages) and knows
nothing of the others; ``jobs`` applies them to stored tables.
"""
