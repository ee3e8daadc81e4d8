"""Operators that turn a raw document table into training data for language models.

Every operator takes DataFrames and returns DataFrames. Rows are told apart
by ``row_key``, a hash of the document id and its text, so that missing and
repeated ids are harmless; other columns of the input never take part.
"""
