"""Prepare text corpora for training language models: filter, deduplicate, mix, tokenise and pack.

Operators that annotate documents preserve all input rows and columns and add their own columns.
An added column replaces any input column with the same name (case-insensitive).
"""
