"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Operators take DataFrames with the columns listed in their docstrings and ignore all other columns,
regardless of name. A column added by an operator overwrites any input column with the same name.
"""
