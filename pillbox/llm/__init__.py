"""Operators for preparing language-model training text.

Every operator takes a DataFrame with a key and a text (or vector, or URL)
column and returns a DataFrame; functions named after a job read the tables of
a folder and apply one operator to a whole table.
"""
