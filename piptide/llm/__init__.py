"""Corpus preparation for language-model training: filtering, deduplication, tokenization, packing and archiving.

Operators take a DataFrame and read only the columns listed in their docstring, so extra columns may have any name.
Nothing else in piptide depends on this package.
"""
