"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes a documents DataFrame and returns one; ``jobs``
applies them to stored tables. Nothing outside this package imports it.
"""
