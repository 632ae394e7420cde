"""Operators that prepare large text corpora for language-model training.

Each module holds one operator: it takes DataFrames and returns DataFrames,
keeps every column it was given, and replaces a column only where its own
output has the same name.  ``queries`` applies them to a folder of tables.
"""
