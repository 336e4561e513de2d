"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface, and the query that
applies it to a folder of corpus tables. Nothing else in the library imports
this package.
"""
