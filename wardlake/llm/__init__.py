"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a data folder. Nothing else in the library
imports this package.
"""
