"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  Each module holds one operator; ``queries``
applies them to a folder of tables.
"""
