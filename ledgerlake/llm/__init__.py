"""Operators that prepare text corpora for language-model training.

Every module works alone on DataFrames; ``jobs`` applies them to a folder of tables.
Nothing outside this package imports it.
"""
