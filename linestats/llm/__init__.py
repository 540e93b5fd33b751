"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own parameters, and a thin query that applies it to the tables of a
folder. Nothing outside this package depends on it.
"""
