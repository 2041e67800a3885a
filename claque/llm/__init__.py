"""Prepare text corpora for language model training: filter, deduplicate, protect, mix and encode.

Operators that add columns pass all other columns through. An added column overwrites any input
column with the same name.
"""
