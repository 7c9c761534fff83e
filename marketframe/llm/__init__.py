"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own column parameters. ``queries`` applies them to stored tables.
"""
