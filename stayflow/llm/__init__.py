"""Corpus preparation for language model training: filtering, deduplication, scoring, search and packing.

Operators take DataFrames. Documents have a string ``text`` column and, where results reference them, an integer
``doc_id``. Null text is always treated as empty. A column added by an operator overwrites any existing column of
the same name; all other extra columns are passed through or ignored.
"""
