"""Operators for preparing text and vectors for language-model training.

Each module holds one operator over DataFrames; :mod:`.jobs` applies them to
stored tables.  Nothing else in the library imports this package.
"""
