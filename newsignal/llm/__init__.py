"""Preparation of text corpora for language-model training.

One module per operator, each a function from DataFrames to a DataFrame, plus
``queries`` with the named jobs over a data folder.
"""
