"""Operators for preparing language-model training data.

Each module holds one operator: it takes DataFrames (or a text column) and
returns a DataFrame. ``queries`` applies them to the tables of a folder.
Nothing else in the library depends on this subpackage.
"""
