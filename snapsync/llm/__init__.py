"""Operators for preparing language-model training corpora.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to a folder of tables.
"""
