"""Operators for preparing language-model training data.

Each module holds one operator. They take and return DataFrames, and the ``<name>_documents``-style
functions at the end of a module run it over the tables of a data folder.
"""
