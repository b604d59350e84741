"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of texts. Operators take
DataFrames and column names; jobs that read ``documents`` from a folder of
tables and return digest columns are in ``jobs``.
"""
