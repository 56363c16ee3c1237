"""Operators that prepare large text collections for language-model training.

Every module holds one operator with a general interface (DataFrame in,
DataFrame out) and, at its end, a job that applies it to the tables of a data
folder.  Nothing else in the library imports this package.
"""
